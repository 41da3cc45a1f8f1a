"""Test data generators. All patients, records and models are synthetic, and many values are deliberately invalid."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from prodrome.sources.layouts import EXPORT_COLUMNS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}

UTC_OFFSETS = ["Z", "+00", "-05", "+0530", "-03:30", "+18", "-18:00", "+1759"]
INVALID_DATES = [
    None,
    "",
    "unknown",
    "2012-03-04",
    "2012-03-04T05:06:07",
    "2012-03-04 05:06:07Z",
    "2012-3-4T05:06:07Z",
    "2012-03-04T05:06:07.5Z",
    "2012-03-04T05:06:07z",
    "2012-03-04T05:06:07UTC",
    " 2012-03-04T05:06:07Z",
    "2012-03-04T05:06:07Z ",
    "2012-03-04T05:06:07Z\n",
    "2012-13-04T05:06:07Z",
    "2012-00-04T05:06:07Z",
    "2012-04-31T05:06:07Z",
    "2012-02-30T05:06:07Z",
    "2011-02-29T05:06:07Z",
    "1900-02-29T05:06:07Z",
    "2012-03-04T24:00:00Z",
    "2012-03-04T05:60:07Z",
    "2012-03-04T05:06:60Z",
    "2012-03-04T05:06:07+5",
    "2012-03-04T05:06:07+05:",
    "2012-03-04T05:06:07+0560",
    "2012-03-04T05:06:07+1801",
    "2012-03-04T05:06:07-19",
    "2012-03-04T05:06:07+05:00:00",
    "0000-00-00T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "２０１２-03-04T05:06:07Z",
]
VALID_NUMBERS = {
    " 1.5 ": 1.5,
    ".75": 0.75,
    "12.": 12.0,
    "+3.5": 3.5,
    "-2": -2.0,
    "1e3": 1e3,
    "1.2E-1": 0.12,
    "\t7\v\n": 7.0,
}
INVALID_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1,5",
        "1 5",
        "1.2.3",
        "<0.01",
        "N/A",
        "1_000",
    ),
    *(
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1.0d",
        "1f",
        "0x1p3",
        "١٢",
        "\u00a05",
        "5\x01",
    ),
]
CODES = [
    *["428.0"] * 2,
    "428",
    "428.00",
    " 428.0",
    "428,0",
    "390",
    "390.1",
    "494.9",
    "495",
    "4.1e2",
    "V45.0",
    "",
    None,
]
CODES += [f"{number}.1" for number in range(380, 396)]
NAMES = [
    "Zinc",
    "zinc",
    "Zinc ",
    "Zévu",
    "Ze\u0301vu",
    'A, "B" \\',
    "BMI",
    "428.0",
    "\uff5e",
    "\U0001f48a",
    "",
    None,
]
NAMES += ["two\nlines", "carriage\r\nreturn"]
FILE_PATHS = [
    "a/encounter.csv",
    "a/encounter_outpatient.CSV",
    "outpatient/b-c.csv",
    "b/OUTPATIENT.csv~",
    "b/old é+%20=encounter.csv.bak",
    "folder/",
    ".csv",
    "long/" * 80 + "x.csv",
]


def arrow_schema(table_name):
    if table_name in EXPORT_COLUMNS:
        fields = [
            (column, pa.string()) for column in EXPORT_COLUMNS[table_name].split()
        ]
        return pa.schema([*fields, ("received_at", pa.timestamp("us", "UTC"))])
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are empty and omitted columns are null."""
    for name in (*EXPORT_COLUMNS, *TABLE_SCHEMAS):
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _Generator(random.Random):
    def patient(self):
        """Return a random patient ID, skewed so that one patient has about a third of all rows."""
        if self.random() < 1 / 3:
            return "P0"
        return self.choice(
            [None, "", " ", "p1", "P1 ", *(f"P{number}" for number in range(1, 90))]
        )

    def encounter(self):
        return (
            "E0"
            if self.random() < 0.03
            else self.choice([None, "", *(f"E{number}" for number in range(1, 400))])
        )

    def date(self):
        if self.random() < 0.12:
            return self.choice(INVALID_DATES)
        timestamp = datetime(2008, 1, 1) + timedelta(hours=self.randrange(7 * 365 * 24))
        return timestamp.isoformat() + self.choice(UTC_OFFSETS)

    def number(self):
        return (
            self.choice([*VALID_NUMBERS, *INVALID_NUMBERS, "0"])
            if self.random() < 0.3
            else f"{self.uniform(40, 190):.1f}"
        )

    def feature(self):
        source = self.choice(["diagnosis", "lab", "medication", "vital", "unknown"])
        return {
            "event_source": source,
            "feature": self.choice(CODES if source == "diagnosis" else NAMES) or "",
        }

    def export(self, table_name, num_rows):
        column_generators = {
            "encounter_id": self.encounter,
            "patient_id": self.patient,
            "date_text": self.date,
            "icd9_code": lambda: self.choice(CODES),
            "height_unit": lambda: self.choice(
                ["cm", "cm", "in", "in", "CM", "ft", "cm ", "", None]
            ),
            "weight_unit": lambda: self.choice(
                ["kg", "kg", "lbs", "lbs", "lb", "cm", "", None]
            ),
            **dict.fromkeys(
                ["lab_name", "loinc_code", "medicine", "note", "remark"],
                lambda: self.choice(NAMES),
            ),
        }
        rows = [
            {
                column: column_generators.get(column, self.number)()
                for column in EXPORT_COLUMNS[table_name].split()
            }
            | {
                "received_at": datetime(2014, 1, 1, tzinfo=timezone.utc)
                + timedelta(weeks=self.randrange(-40, 4))
            }
            for _ in range(num_rows)
        ]
        return rows + self.sample(rows, num_rows // 10)

    def file_lines(self, path):
        lines = self.choice(
            [
                [],
                [""],
                ["source,enc", "ounter\r"],
                [" Exact,E1,P1,,,,2009-01-01T00:00:00Z"],
            ]
        )
        for _ in range(40):
            clinic = self.choice(
                ["Ward", '"East, ""New"" Wing"', '"open, never closed', ""]
            )
            fields = [
                "Exact-1",
                self.encounter(),
                self.choice(['"P2"', self.patient()]),
                "D1",
                clinic,
            ]
            fields += ([] if "outpatient" in path else ["ward"]) + [
                self.date(),
                self.choice(['"a, b', "é\u00a0\f"]),
            ]
            text = ",".join(field or "" for field in fields)[
                : self.choice([20, *[200] * 8])
            ].replace("\n", "\r")
            offsets = [
                0,
                *sorted(self.sample(range(len(text)), self.choice([0, 0, 1, 3]))),
                len(text),
            ]
            lines += [
                text[start:stop] + self.choice(["", "\r", " \t"])
                for start, stop in zip(offsets, offsets[1:])
            ]
        line_numbers = sorted(
            self.sample(range(1, self.choice([500, 10**6, 10**15])), len(lines))
        )
        return [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for line_no, text in zip(line_numbers, lines)
        ]

    def scores(self, tool, valid_scores):
        invalid_scores = [None, float("nan"), -1.0, 99.0]
        return [
            {
                "tool": tool,
                "patient_id": self.patient(),
                "score": self.choice(valid_scores * 4 + invalid_scores),
            }
            for _ in range(300)
        ]

    def bag(self, bag_id):
        feature_keys = {tuple(self.feature().values()) for _ in range(40)} | {
            ("intercept", ""),
            ("intercept", "second"),
        }
        weights = [
            float("nan"),
            float("inf"),
            0.0,
            40.0,
            *(self.gauss(0, 0.02) for _ in range(30)),
        ]
        return [
            {
                "bag_id": bag_id,
                "event_source": source,
                "feature": feature,
                "weight": self.choice(weights),
            }
            for source, feature in sorted(feature_keys)
        ]

    def subtree(self, tree_id, node_no):
        node = {"tree_id": tree_id, "node_no": node_no}
        if node_no > 1 and self.random() < 0.04:
            return []
        if node_no >= 16 or (node_no > 1 and self.random() < 0.2):
            return [node | {"vote": self.choice([0, 1, 1, 1, 2])}]
        threshold = self.choice(
            [0.0, 1.0, -1.0, 60.0] * 6
            + [None, float("nan"), float("inf"), float("-inf")]
        )
        invalid_fields = self.choice(
            [{}] * 30 + [{"feature": None}, {"event_source": None}, {"vote": 1}]
        )
        split_node = node | self.feature() | {"threshold": threshold} | invalid_fields
        return [
            split_node,
            *self.subtree(tree_id, 2 * node_no),
            *self.subtree(tree_id, 2 * node_no + 1),
        ]


def generate_edge_case_tables(seed=1):
    """Generate small tables covering every data quality issue the library handles."""
    generator = _Generator(seed)
    row_counts = dict(zip(EXPORT_COLUMNS, (250, 120, 700, 900, 500, 250)))
    tables = {
        name: generator.export(name, num_rows) for name, num_rows in row_counts.items()
    }
    lines = [line for path in FILE_PATHS for line in generator.file_lines(path)]
    tables["encounter_export_lines"] = generator.sample(lines, len(lines))
    tables["screening_scores"] = [
        *generator.scores("fine", [generator.random() for _ in range(200)]),
        *generator.scores("steps", [percent / 100 for percent in range(0, 101, 5)]),
        *generator.scores("flag", [0.0, -0.0, 1.0]),
        *generator.scores("", [0.5]),
        *generator.scores("unusable", []),
        {"tool": "one patient", "patient_id": "P0", "score": 0.9},
    ]
    tables["candidate_features"] = [
        *({"list_name": "broad"} | generator.feature() for _ in range(40)),
        *[{"list_name": "one lab", "event_source": "lab", "feature": "Zinc"}] * 2,
        {
            "list_name": "no match",
            "event_source": "medication",
            "feature": "nobody takes this",
        },
        {"list_name": "", "event_source": "vital", "feature": "pulse"},
    ]
    tables["bag_weights"] = [
        row for bag_id in (-3, 0, 2**40) for row in generator.bag(bag_id)
    ]
    tables["bag_weights"].append(
        {
            "bag_id": 7,
            "event_source": "lab",
            "feature": "nobody has this",
            "weight": 1.0,
        }
    )
    tables["forest_nodes"] = [
        node
        for tree_id in (-1, 0, 3, 4, 2**40)
        for node in generator.subtree(tree_id, 1)
    ]
    tables["forest_nodes"] += [
        {"tree_id": 9, "node_no": 2, "vote": 1},
        {"tree_id": 10, "node_no": 1, "vote": 1},
    ]
    return tables
