"""Small synthetic test tables that cover edge cases."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewood.schema import ANALYSIS_COLUMNS, FEATURES, STORED_CLASSES, TABLE_SCHEMAS

# A Sunday, one second before a UTC day, week and month boundary, shortly after the start of DST.
MONTH_END = datetime(2024, 3, 31, 23, 59, 59, tzinfo=timezone.utc)
HEADER = ";".join(ANALYSIS_COLUMNS)
VALID_CELLS = [
    "8",
    "0.5",
    "0.1",
    "2",
    "0.08",
    "15",
    "45",
    "0.997",
    "3.3",
    "0.6",
    "10.5",
    "6",
]

# Deliberately malformed values, and valid values in unusual formats.
EDGE_CASE_CELLS = [
    *[
        "",
        " ",
        '""',
        ' "" ',
        '" "',
        '"',
        '"7',
        '7"',
        '""7""',
        '"7"',
        ' "7.5" ',
        '" 7"',
        " 7  ",
    ],
    *[
        "7.",
        ".5",
        ".",
        "+7",
        "-7",
        "--7",
        "1e1",
        "1E-1",
        "1e",
        "e1",
        "1.2.3",
        "7,5",
        "007",
        "-0",
    ],
    *[
        "NaN",
        '"NaN"',
        "nan",
        "-NaN",
        "Inf",
        "-Inf",
        "+Inf",
        "inf",
        "Infinity",
        "NULL",
        "1d",
        "1f",
    ],
    *[
        "0x1p3",
        "1_0",
        "\t7",
        "7\t",
        "7\r",
        "7\u2028",
        "\u0667",
        "\uff17",
        "\u22127",
        "\u00a07",
    ],
    *["99.9", "100", "-0.5", "9" * 3000 + "x"],
]
EDGE_CASE_GRADES = [None, nan, inf, -inf, -1.0, -0.5, -9.9, 100.0, 999.0, 3e9]
EDGE_CASE_GRADES += [2147483647.5, -2147483648.9]
TAGS = ["main", "Main", "main ", "", "cuvée/2024: 100%", "\U0001f377" * 3, "long" * 80]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: dict[str, Sequence[dict]]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_clean_samples(count: int, seed: int, first_id: int = 0) -> list[dict]:
    """Generate samples graded by alcohol and volatile acidity. Citric acid is constant."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        row = {name: round(rng.gauss(5, 1), 1) for name in FEATURES} | {
            "citric_acid": 0.1
        }
        signal = row["alcohol"] - row["volatile_acidity"] + rng.gauss(0, 0.3)
        measured_at = MONTH_END + timedelta(
            seconds=rng.choice([0, 1, 3600, -86400 * 9, 86400 * 40])
        )
        row |= {
            "sample_id": first_id + 3 * index,
            "winery_id": rng.choice([None, 1, 1, 1, 2, 3]),
            "measured_at": measured_at,
            "received_at": measured_at,
            "quality": min(8, max(3, round(5.5 + signal * 0.7)))
            + rng.choice([0, 0, 0, 0.9]),
        }
        rows.append(row)
    return rows


def line_of(sample: dict) -> str:
    """Format a sample as a semicolon-delimited line."""
    return ";".join(str(sample[name]) for name in ANALYSIS_COLUMNS)


def make_edge_case_lines() -> list[str]:
    """Build lines with each edge-case value first, middle and last, plus structural edge cases."""
    valid_line = ";".join(VALID_CELLS)
    lines = [
        ";".join([*VALID_CELLS[:index], cell, *VALID_CELLS[index + 1 :]]) + ending
        for cell in EDGE_CASE_CELLS
        for index, ending in [(0, ""), (5, "\r"), (11, ""), (11, "\r")]
    ]
    return lines + [
        *["", "\r", "   ", "  \r", "\r\r", " \r ", "\t", ";" * 11, ";" * 10, "7"],
        *[HEADER, valid_line, valid_line],
        *[
            valid_line + ";",
            valid_line + ";" + "note " * 4000,
            valid_line.replace(";", ","),
            valid_line[:-2],
            valid_line[:-1],
        ],
        *[
            "NaN;x;;" + ";".join(VALID_CELLS[3:]),
            "NaN;x;1;" + ";".join(VALID_CELLS[3:11]) + ";-1",
        ],
    ]


def make_tree_rows(
    model_id: int, tree_no: int, depth: int, draw: random.Random
) -> list[dict]:
    """Build a random tree with non-contiguous node numbers and small counts to make ties common."""
    node_numbers = iter(draw.sample(range(1, 1000), 2 ** (depth + 1)))
    rows = []

    def build_subtree(node_no: int, remaining_depth: int) -> list[float]:
        row = {"model_id": model_id, "tree_no": tree_no, "node_no": node_no}
        if remaining_depth == 0 or (node_no and draw.random() < 0.2):
            counts = [0.0] * STORED_CLASSES
            for label in draw.choices([4, 5, 6, 7], k=draw.randint(1, 3)):
                counts[label] += 1
            row |= {"feature_no": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
        else:
            row |= {"left_no": next(node_numbers), "right_no": next(node_numbers)}
            row["feature_no"] = draw.choice([1, 2, 7, 10])
            row["threshold"] = draw.choice([-1, 0, 0.5])
            child_counts = build_subtree(
                row["left_no"], remaining_depth - 1
            ), build_subtree(row["right_no"], remaining_depth - 1)
            counts = [a + b for a, b in zip(*child_counts)]
        rows.append(row | {"class_counts": counts})
        return counts

    build_subtree(0, depth)
    return rows


def make_model_tables() -> dict[str, list[dict]]:
    """Build the saved model and node tables.

    Model 7 is the latest with nodes and has the same timestamp as model 5. Model 3 has only
    root nodes, and model 9 has no nodes.
    """
    rng, models, nodes = random.Random(4), [], []
    for model_id, day, num_trees, depth in [
        (3, 0, 2, 0),
        (5, 1, 3, 2),
        (7, 1, 12, 6),
        (9, 2, 4, 3),
    ]:
        models.append(
            {
                "model_id": model_id,
                "saved_at": MONTH_END + timedelta(days=day),
                "num_trees": num_trees,
                "max_depth": depth,
                "scaler_mean": [5.0] * len(FEATURES),
                "scaler_std": [0.0 if name == "density" else 1.0 for name in FEATURES],
            }
        )
        for tree_no in range(num_trees if model_id != 9 else 0):
            nodes += make_tree_rows(
                model_id, tree_no, depth if tree_no != 1 else 0, rng
            )
    nodes += make_tree_rows(model_id=11, tree_no=0, depth=1, draw=rng)
    rng.shuffle(nodes)
    return {"saved_models": models, "model_nodes": nodes}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with nulls, duplicates, ties, skewed keys and unmatched IDs."""
    test_rows = _make_dirty_samples(60, seed=3)
    test_rows += [test_rows[0]] * 40 + test_rows[50:]
    return {
        "training_samples": _make_dirty_samples(150, seed=1),
        "validation_samples": _make_dirty_samples(60, seed=2),
        "test_samples": test_rows,
        "prediction_log": _make_prediction_log(
            [row["sample_id"] for row in test_rows[:30]]
        ),
        "late_grades": _make_grades([row["sample_id"] for row in test_rows[:20]]),
        **_make_delivery_tables(),
        **make_model_tables(),
    }


def _make_dirty_samples(count: int, seed: int) -> list[dict]:
    overrides = [
        *[{"quality": grade} for grade in [*EDGE_CASE_GRADES, 0.0, 99.9]],
        *[
            {name: invalid_value}
            for name, invalid_value in zip(FEATURES, [None, nan, inf, -inf] * 3)
        ],
        *[{"ph": 0.0}, {"ph": -0.0}, {"density": 5000.0}, {"measured_at": None}],
        {"measured_at": datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)},
    ]
    rows = make_clean_samples(count + len(overrides), seed)
    rows = rows[:count] + [
        row | override for row, override in zip(rows[count:], overrides)
    ]
    return [row | {"sample_id": 7 * index - 50} for index, row in enumerate(rows)]


def _make_prediction_log(sample_ids: list[int]) -> list[dict]:
    rng, rows = random.Random(5), []
    for prediction_id in range(-5, 400):
        votes = rng.choices([4, 5, 5, 6, 6, 7][: rng.randint(1, 6)], k=10)
        probability = [votes.count(label) / 10 for label in range(STORED_CLASSES)]
        days = rng.choice([-28, -27, -14, 0])
        scored_at = MONTH_END + timedelta(days=days, seconds=rng.randint(0, 1))
        row = {
            "prediction_id": prediction_id,
            "model_tag": rng.choice(TAGS + ["main"] * 6),
            "sample_id": rng.choice([*sample_ids, 10**12, *[sample_ids[0]] * 15]),
            "winery_id": rng.choice([None, 1, 1, 2]),
            "scored_at": scored_at,
            "logged_at": scored_at,
            "label": rng.choice([None, 2**31 - 1, -(2**31), *range(-1, 14), *votes]),
            "prediction": rng.choice([None, 0.0, 8.0, *map(float, votes)]),
            "probability": rng.choice([None, *[probability] * 9]),
        }
        rows.append(row)
    perfect_prediction = {
        "label": 5,
        "prediction": 5.0,
        "probability": [float(c == 5) for c in range(9)],
    }
    overrides = [{"model_tag": "unlabelled", "label": None}]
    overrides += [{"model_tag": "perfect"} | perfect_prediction] * 49
    rows += [
        rows[0] | override | {"prediction_id": 1000 + n}
        for n, override in enumerate(overrides)
    ]
    return rows + rows[:20] + rows[2:3] * 30


def _make_grades(sample_ids: list[int]) -> list[dict]:
    rng, rows = random.Random(6), []
    for grade_id in range(80):
        graded_at = MONTH_END + timedelta(
            days=rng.choice([-14, 0, 14]), seconds=rng.randint(0, 1)
        )
        row = {
            "grade_id": grade_id,
            "sample_id": rng.choice(
                [*sample_ids, 10**12, 10**13, *[sample_ids[0]] * 8]
            ),
            "quality": rng.choice([None, nan, -1.0, 100.0, 5.0, 5.9, 6.0, 7.0]),
            "graded_at": graded_at,
            "received_at": graded_at,
        }
        rows.append(row)
    return rows + rows[:10]


def _make_delivery_tables() -> dict[str, list[dict]]:
    spaced_names = [name.replace("_", " ") for name in ANALYSIS_COLUMNS]
    headers = [
        HEADER,
        ";".join(f'"""{name}""""' for name in spaced_names) + "\r",
        "\ufeff" + "; ".join(spaced_names).upper(),
        ";".join(FEATURES),
        ";".join(reversed(ANALYSIS_COLUMNS)),
        ";".join(VALID_CELLS),
        *[HEADER.replace(";", ","), HEADER + ";", HEADER + "\r\r", ""],
        *['x;"1E3"', '"\ufeff' + HEADER],
    ]
    file_contents = [
        [header, *map(line_of, make_clean_samples(12, seed))]
        for seed, header in enumerate(headers)
    ]
    file_contents[0] += make_edge_case_lines()
    file_contents += [
        [],
        [HEADER],
        [HEADER],
        [HEADER, "x"],
        [HEADER, ";".join(VALID_CELLS), "x"],
    ]
    files = [
        {
            "file_id": file_id,
            "dataset": ["test", "training", "validation"][file_id % 3],
            "file_path": "inbox/cuvée spéciale.csv",
            "delivered_at": MONTH_END + timedelta(seconds=file_id % 2),
        }
        for file_id in range(len(file_contents) - 1)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(file_contents)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return {"csv_files": files, "csv_lines": lines}
