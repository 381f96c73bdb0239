"""Sales metrics from the policy table by manager, month, hierarchy, postal code and term."""
