"""Header mapping for branch expense sheets and column definitions for the cost table."""

# Maps each source header, spelt exactly as in the branch template, to its column name.
EXPENSE_HEADERS = {
    "RegionName": "region_name",
    "Branch Name/Code": "branch_name",
    "Branch_name": "actual_branch",
    "Actual Branch Name": "branch_location",
    "Branch manager": "branch_manager",
    "RH Name": "rh_name_name",
    "No. of Employees": "no_of_emp",
    "Month": "month_period",
    "Courier Charges": "courier_charges",
    "Internet Charges": "internet_charges",
    "Telephone Expenses": "telephone_expenses",
    "Diwali Expenses (Festival Expenses)": "festival_expenses",
    "Electricity Charges": "electricity_charges",
    "Food & refreshment Expenses": "food_refreshment",
    "Housekeeping Expenses": "housekeeping_expenses",
    "Office Expenses": "office_expenses",
    "Printing & Stationery Exp.": "printing_stationery",
    "Staff Welfare Expenses": "staff_exp",
    "Stipend Expenses": "stipend_expenses",
    "Misc. Exp": "misc_exp",
    "Repair & maintenance": "repair_maintenance_period",
    "travelling and conveyance Exp": "travelling_conveyance_exp",
    "Hotel accomodation": "hotel_accomodation",
    "Water Charges": "water_charges",
    "Rent": "rent",
    "Total": "total_exp",
}

# Repairs may be an amount or free text. They are included in a sheet's total but are not loaded.
REPAIR_COLUMN = "repair_maintenance_period"

COST_COLUMNS = tuple(name for name in EXPENSE_HEADERS.values() if name != REPAIR_COLUMN)
TEXT_COLUMNS = COST_COLUMNS[: COST_COLUMNS.index("no_of_emp")]
AMOUNT_COLUMNS = COST_COLUMNS[COST_COLUMNS.index("courier_charges") :]
CATEGORIES = tuple(name for name in AMOUNT_COLUMNS if name != "total_exp")

# Sort order for deduplication: later rows supersede earlier ones for the same branch and month.
RESTATEMENT_ORDER = ("received_at", "file_id", "source_row")
