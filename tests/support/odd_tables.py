"""Generate a full data directory of synthetic, deliberately dirty tables.

Values are sampled from short lists to produce duplicate keys and tied totals. The data is skewed:
the first value of each list appears in about a third of rows. Nullable columns are often null.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from coverledger.plans.expenses.layout import EXPENSE_HEADERS
from coverledger.plans.intake.payroll import PAYROLL_HEADERS
from tests.support.builders import workbook, write_table

BRANCHES = [
    "Head Office",
    "A/B",
    "A B",
    "a b",
    " A B\t",
    "",
    "nan",
    "Café, Nord",
    "X\\Y",
    "Z=1%",
]
EMPLOYEES = ["E1", "E2", "E3", "e3", "E5", "E6", "10", ""]
CODES = ["10", "9", "11", "12", "E1", "0", "direct", "DIRECT", ""]
AGENTS = ["500", *map(str, range(501, 520)), "0", "Direct", "DIRECT", ""]
SEGMENTS = ["Motor", "HEALTH", "health", "Life", "life ", "SME", "Travel", ""]
LABELS = ["Apr-25", "May-25", "Jun-25", "Aug-25", "Oct-25", "APR-25", "Jan-26", ""]
SHEET_MONTHS = [
    "April",
    "APRIL",
    "May",
    "Apr-25",
    "4",
    "11",
    "007",
    "a.b `c`",
    "x - y",
    "",
]
AMOUNTS = ["100.00", "0.00", "-100.00", "0.01", "199.50", "250.25", "99999999.99"]
NUMBER_CELLS = [
    "100",
    " 12.345\xa0",
    "-0.005",
    "1e3",
    ".5",
    "7.",
    "+3",
    "900",
    "nan",
    "NaN",
    "",
]
BAD_CELLS = ["1,200", "12d", "-", "inf", " ", " nan ", "1e100", "1000000000000000"]
DATE_CELLS = [
    "2025-04-01",
    "4/9/2025",
    " 2025-06-30 23:59:59",
    "2025-02-30",
    "blank",
    "NaT",
    "",
]
MONTH_CELLS = [
    *(
        "Apr-25",
        "may-2025",
        "June 2025",
        " JUL 2025",
        "2025-08-15",
        "9/9/2025",
        "Oct-25",
    ),
    *("Nov-25", "June-25", "2025-06"),
]
CASE_CELLS = [
    "12",
    "12.0",
    "0012",
    "1.2E+1",
    "1",
    "-0",
    "C-12",
    "900719931005021981",
    "nan",
    "",
]
REMARKS = [
    "plain",
    'say "hi", twice',
    "two\r\nlines\n",
    "back\\",
    " padded ",
    "#",
    "भुगतान ~",
    "",
]


class _RandomDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, null_rate=0.08):
        draw = self.random.random()
        if draw < null_rate:
            return None
        return values[0] if draw < null_rate + 0.25 else self.random.choice(values)

    def day(self, null_rate=0.05):
        month_start = date(
            2024 + self.random.choice([0, 1, 1]), self.random.randint(1, 12), 1
        )
        return self.pick(
            [month_start + timedelta(days) for days in (0, -1, 1, 14, 30)], null_rate
        )

    def moment(self):
        return datetime(2025, self.random.randint(2, 5), 1, self.random.choice([0, 23]))

    def seller(self):
        return {
            "d_region": self.pick(["West", "East", ""]),
            "d_branch": self.pick(BRANCHES),
            "emp_id": self.pick(EMPLOYEES),
            "rm_code": self.pick(CODES),
            "rm_name": self.pick(["Ana", "ANA", "Zoë"]),
        }

    def sale(self):
        return {
            **self.seller(),
            "inst_no": self.pick(["3", "23", "1", "1.0", "nan", ""]),
            "policy_no": self.pick(["P1", "P2", "007", "P4", "P5", ""]),
            "ref_pos_code": self.pick(AGENTS),
            "biz_type": self.pick(["N", "R", "R", "N", "E", "n"], 0.02),
            "segment": self.pick(SEGMENTS),
            "pincode": self.pick(
                ["400001", " 400001 ", "560002", "040001", "400001\n", "4000"]
            ),
        }

    def fact(self):
        return {
            **self.sale(),
            "c_no": self.pick([*CASE_CELLS, *map(str, range(100, 160))]),
            **{
                name: self.day()
                for name in ("start_date_a", "expiry_date", "tp_expiry_date")
            },
            "month_period": self.pick(LABELS),
            "nop": self.pick([0, 5], 0.2),
            **{
                n: self.pick(AMOUNTS)
                for n in ("gross_premium", "payin_amount", "payout_amount")
            },
        }

    def export(self, invalid_rate=0.0):
        def pick_amount():
            return self.pick(
                BAD_CELLS if self.random.random() < invalid_rate else NUMBER_CELLS
            )

        return {
            **self.sale(),
            "c_no": self.pick(CASE_CELLS),
            **{
                n: self.pick(DATE_CELLS)
                for n in ("start_date", "expiry_date", "tp_expiry_date")
            },
            **{
                name: pick_amount()
                for name in ("gross_premium", "payin_amount", "payout_amount")
            },
            "nop": self.pick(["1", "0", "nan", "x"]),
            "remarks": self.pick(REMARKS),
        }

    def headers(self, names, drop_rate=0.03):
        headers = [name for name in names if self.random.random() > drop_rate]
        headers += self.random.sample(
            [*names, *(f" {n.upper()}" for n in names), "Extra", None], 3
        )
        return self.random.sample(headers, len(headers))

    def expense_cell(self, header):
        choices = {
            "Month": MONTH_CELLS,
            "Branch Name/Code": ["BR/1", " BR/1\t", "br/1", "NaN", " nan "],
            "Branch_name": BRANCHES,
            "RegionName": ["West", " West", "nan", "NAN", ""],
        }
        return self.pick(choices.get(header, NUMBER_CELLS + BAD_CELLS[:3]))

    def expense_sheet(self, num_rows):
        headers = self.headers(list(EXPENSE_HEADERS))
        widths = [self.pick([len(headers)] * 6 + [0, 9], 0) for _ in range(num_rows)]
        return [
            headers,
            *([*map(self.expense_cell, headers)][:width] for width in widths),
        ]

    def policy_sheet(self):
        records = [self.export(0.02) for _ in range(self.random.randint(0, 6))]
        headers = self.headers(list(self.export()))
        return [
            headers,
            *([record.get(name, "x") for name in headers] for record in records),
        ]

    def payroll_sheet(self):
        headers = self.headers(list(PAYROLL_HEADERS), 0.08)
        cells = NUMBER_CELLS + DATE_CELLS + BRANCHES
        return [headers, *([self.pick(cells) for _ in headers] for _ in range(4))]

    def marked_csv(self):
        header, *rows = self.policy_sheet()
        buffer = io.StringIO()
        prefixed_rows = (
            [self.pick([f"~{cell or ''}", cell], 0) for cell in row] for row in rows
        )
        csv.writer(buffer).writerows([header, *prefixed_rows])
        return buffer.getvalue().encode(
            self.pick(["utf-8", "utf-8-sig", "utf-8", "utf-16"], 0)
        )

    def inbox(self):
        builders = {
            "policy": lambda: workbook(*self.policy_sheet()),
            "expense": lambda: workbook(*self.expense_sheet(3)),
            "salary": lambda: workbook(*self.payroll_sheet()),
        }
        extensions = [".xlsx", ".xlsx", ".XLSX", ".v2.xls", ".xlsx.bak", ""]
        files = [
            (
                f"{folder}/{number % 2}/file {number // 2}{self.pick(extensions, 0)}",
                build(),
            )
            for folder, build in builders.items()
            for number in range(10)
        ]
        files += [
            (f"processed/a/{number}.csv", self.marked_csv()) for number in range(8)
        ]
        files += [(path, content[: len(content) // 2]) for path, content in files[::9]]
        files += [(f"policy/again/{n}.xlsx", files[n % 3][1]) for n in range(5)]
        files += [
            ("policy/a/.xlsx", b""),
            ("processed/a/b.CSV", b"a\n1"),
            ("processed/c.csv", b""),
        ]
        return [{"file_path": path, "file_bytes": content} for path, content in files]

    def with_repeats(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)


def write_edge_case_tables(data_dir, seed):
    gen = _RandomDataGenerator(seed)
    pick = gen.pick
    invalid_rates = {
        "in/a.xlsx": 0,
        "other/a.xlsx": 0,
        "in/b.v2.XLS": 0,
        "in/bad.xlsx": 0.1,
    }
    amount_columns = ("gross_premium", "payin", "payout", "retention", "overall_salary")
    tables = {
        "policy_facts": [
            {**row, "entry_date_db": gen.day(0)}
            for row in gen.with_repeats([gen.fact() for _ in range(700)])
        ],
        "policy_exports": [
            {
                **gen.export(invalid_rates[name]),
                "source_file": name,
                "received_at": gen.moment(),
            }
            for name in (pick(list(invalid_rates), 0) for _ in range(400))
        ],
        "inbox_files": gen.inbox(),
        "expense_sheets": [
            {
                "file_id": file_id,
                "source_row": number,
                "received_at": gen.moment(),
                "cells": cells,
            }
            for file_id in range(12)
            for number, cells in enumerate(gen.expense_sheet(file_id * 2), start=1)
            if (file_id, number) != (1, 1)
        ],
        "salary_data": [
            {
                "cost_centre": pick(BRANCHES),
                "employee_code": pick([*EMPLOYEES, "E8", "E9"]),
                "rm_code": pick(CODES, 0.3),
                "employee_name": pick(["ANA", "ZOË"]),
                "month_period": pick(LABELS),
                "dt_month_period": gen.day(),
                "overall_salary": pick(AMOUNTS[:-1]),
            }
            for _ in range(250)
        ],
        "rm_report_rows": [
            {
                **gen.seller(),
                "month_period": pick(SHEET_MONTHS),
                **{name: pick([1, 0, 4]) for name in ("active_pos", "nop")},
                **{name: pick(AMOUNTS) for name in amount_columns},
            }
            for _ in range(90)
        ],
        "segment_measures": [
            {
                "d_branch": pick(BRANCHES),
                "segment": pick(SEGMENTS),
                **{name: pick(AMOUNTS[:3]) for name in ("prem", "pii", "po", "ret")},
            }
            for _ in range(40)
        ],
        "branch_targets": [
            {
                "d_branch": pick([*BRANCHES, "é" * 300, "\0" + "*" * 150]),
                "lob": pick(SEGMENTS),
                "fiscal_year": pick([2025, 2024]),
                "target_amount": pick(AMOUNTS),
                "remarks": pick(REMARKS),
            }
            for _ in range(80)
        ],
    }
    for name in ("salary_data", "rm_report_rows", "segment_measures", "branch_targets"):
        tables[name] = gen.with_repeats(tables[name])
    tables["policy_exports"] = gen.with_repeats(tables["policy_exports"])
    for name, rows in tables.items():
        write_table(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)
