"""Test data generators. All applications, messages, files and scores are synthetic."""

import math
import random
from datetime import datetime, timedelta

from riskloom.fields import CATEGORICAL_FIELDS, FIELDS, NUMERIC_FIELDS, TUNED_MODELS

BOM = "\N{BYTE ORDER MARK}"
START = datetime(2024, 1, 1)
HEADER = ",".join(field.upper() for field in FIELDS)

EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -7.5,
    200.0,
    1e6,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CATEGORIES = (
    *(
        None,
        "",
        " t",
        "T",
        "it's",
        'a,"b"',
        "back\\slash",
        "${env:HOME}",
        "__THIS__",
        "a1=t",
    ),
    *("missing", "é", "e\N{COMBINING ACUTE ACCENT}", "note " * 800, "ｅ", "\U0001f600"),
)

EDGE_CASE_NUMBER_STRINGS = (
    *(None, "", " ? ", "NaN", "nA", "NULL", " 007 ", "+1e2", ".5", "30.", "-1", "-0"),
    *("1,200", "12k", "inf", "1e999", "1d", "0x1p3", "１２", "\t5", "5\n", ".", "1 2"),
)


def make_applications(count: int, odd_share: float = 0.0, seed: int = 1) -> list[dict]:
    """Generate a year of typed applications whose labels depend on history, years and income."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        row = {field: round(rng.uniform(0, 400), 1) for field in NUMERIC_FIELDS}
        row |= {field: rng.choice("tf") for field in CATEGORICAL_FIELDS}
        logit = 1.5 * (row["a9"] == "t") + (row["a8"] + row["a15"]) / 80 - 5.75
        row["a16"] = "+" if rng.random() < 1 / (1 + math.exp(-logit)) else "-"
        row["branch_id"] = rng.choice([1, 1, 1, 2, 3, 4 + i % 9])
        row["submitted_at"] = START + timedelta(days=365 * i / count)
        edge_cases = dict.fromkeys(NUMERIC_FIELDS, EDGE_CASE_NUMBERS)
        edge_cases |= dict.fromkeys(CATEGORICAL_FIELDS, EDGE_CASE_CATEGORIES)
        edge_cases |= {
            "a16": (None, "+ ", "yes"),
            "branch_id": (None,),
            "submitted_at": (None,),
        }
        for column, values in edge_cases.items():
            if rng.random() < odd_share:
                row[column] = rng.choice(values)
        rows.append({**row, "application_id": 3 * i - 10})
    return rows


def make_message(
    message_id: int, application_id: int, day: int | None, **fields: str | None
) -> dict:
    """Build a raw feed message sent `day` days after `START`."""
    return {
        "message_id": message_id,
        "application_id": application_id,
        "sent_at": None if day is None else START + timedelta(days=day),
        "received_at": START + timedelta(days=30, minutes=message_id),
        **fields,
    }


def make_csv_line(**fields: str) -> str:
    """Build a complete CSV line in `HEADER` column order."""
    defaults = {field: "1" if field in NUMERIC_FIELDS else "t" for field in FIELDS} | {
        "a16": "+"
    }
    return ",".join((defaults | fields).values())


def edge_case_csv_texts() -> list[str]:
    """Return deliberately malformed CSV contents covering each defect and quirk senders produce."""
    line = make_csv_line()
    quoted_line = make_csv_line(a6='"x, ""y"""', a2='" 007 "', a3='"1,200"', a1='""')
    reversed_lines = ",".join(reversed(HEADER.split(","))), ",".join(
        reversed(line.split(","))
    )
    return [
        f"{HEADER}\n{line}\n{line}\n{quoted_line}\n{make_csv_line(a16='?', a15='', a13=' Core ')}\n",
        f"{BOM}{HEADER}\r\n{make_csv_line(a16='-')}\r\n\r\n{line},extra\r\n{line[:-2]}\r\n{quoted_line}",
        f"\n\r\n{HEADER}\n\n{HEADER}\n \nEND OF FILE\n{',' * 15}\n",
        f'NOTE,{reversed_lines[0]}\n"a, b",{reversed_lines[1]}\n{line}\n',
        '"' + HEADER.replace(",", '","') + f'"\n{make_csv_line(a6="ж\U0001f600")}\n',
        f"{HEADER.replace('A3,', 'DEBT,').replace('A16', 'a16')}\n{line}\n",
        HEADER,
        "\n\n",
        "",
    ]


def scores(count: int, seed: int = 1, decimals: int = 2, **overrides) -> list[dict]:
    """Generate one model's test-set score log. The seed affects the scores but not the targets."""
    rng = random.Random(seed)
    rows = []
    for case_id in range(count):
        target = int(random.Random(case_id).random() < 0.4)
        probability = min(
            max(round(rng.gauss(0.35 + 0.3 * target, 0.25), decimals), 0.0), 1.0
        )
        row = {"case_id": case_id, "target": target, "probability": probability}
        row |= {"run_id": "run", "model": TUNED_MODELS[0], "holdout": "test"}
        rows.append(
            row | {"scored_at": START + timedelta(hours=7 * (case_id % 11))} | overrides
        )
    return rows


def odd_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table."""
    rng = random.Random(5)
    applications = make_applications(240, odd_share=0.2)
    return {
        "applications": [*applications, applications[0] | {"application_id": 2**62}],
        "application_feed": _edge_case_feed(rng),
        "csv_deliveries": _edge_case_deliveries(),
        "score_log": _edge_case_scores(rng),
        "scaling_timings": _edge_case_timings(rng),
        "model_fits": _edge_case_fits(),
        "model_terms": _edge_case_terms(),
        "model_nodes": _edge_case_nodes(),
    }


def blank_tables() -> dict[str, list[dict]]:
    """Return rows with only key fields set for every input table, plus one approved application."""
    run_model = {"run_id": "run", "model": TUNED_MODELS[1]}
    timing = {
        "timing_id": 1,
        "sweep_id": 1,
        "scaling_type": "strong",
        "resource_level": 2,
    }
    return {
        "applications": [{"application_id": 1}, {"application_id": 2, "a16": "+"}],
        "application_feed": [make_message(1, 1, None)],
        "csv_deliveries": [_make_delivery(1, None, None)],
        "score_log": scores(1, target=None, probability=None),
        "scaling_timings": [{**timing, **run_model, "measured_at": START}],
        "model_fits": [{"fit_id": 1, **run_model}],
        "model_terms": [{"term": "a2", "feature": "a2", "weight": 1.0}],
        "model_nodes": [
            {"node_id": 1, "tree_no": 0, "node_no": 1, "node_value": 0.5, **run_model}
        ],
    }


def _edge_case_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in range(150):
        fields = {
            field: rng.choice([*EDGE_CASE_NUMBER_STRINGS, *["250"] * 20])
            for field in NUMERIC_FIELDS
        }
        fields |= {
            name: rng.choice([*EDGE_CASE_CATEGORIES[:6], "na", "t"])
            for name in CATEGORICAL_FIELDS
        }
        fields["a16"] = rng.choice(["+", "-", " + ", "?", None, "yes"])
        skewed_application_id = rng.choice([2, rng.randrange(40), rng.randrange(40)])
        messages.append(
            make_message(
                message_id, skewed_application_id, rng.choice([None, 1, 2, 3]), **fields
            )
        )
    return messages + rng.choices(messages, k=20)


def _make_delivery(
    delivery_id: int, remote_text: str | None, local_text: str | None
) -> dict:
    return {
        "delivery_id": delivery_id,
        "arrived_at": START + timedelta(days=delivery_id),
        "remote_path": f"remote/{delivery_id}.csv",
        "remote_text": remote_text,
        "local_path": f"local/{delivery_id}.csv",
        "local_text": local_text,
    }


def _edge_case_deliveries() -> list[dict]:
    texts = edge_case_csv_texts()
    text_pairs = [
        *((text, texts[0]) for text in texts),
        (None, texts[1]),
        (None, ""),
        (None, None),
    ]
    return [
        _make_delivery(delivery_id, *pair)
        for delivery_id, pair in enumerate(text_pairs)
    ]


def _edge_case_scores(rng: random.Random) -> list[dict]:
    rows = []
    for seed, model in enumerate([*TUNED_MODELS, "baseline_forest"]):
        for row in scores(90, seed, decimals=1 + seed % 2, model=model):
            row["holdout"] = (
                "validation" if row["case_id"] % 3 == 0 and seed < 3 else "test"
            )
            row["branch_id"] = rng.choice([None, 1, 1, 2])
            row["a13"] = rng.choice([None, "", "core", "Core", "core "])
            row["a3"], row["a15"] = rng.choice(EDGE_CASE_NUMBERS), rng.choice(
                EDGE_CASE_NUMBERS
            )
            if rng.random() < 0.2:
                row["probability"] = rng.choice(
                    [*EDGE_CASE_NUMBERS, 0.5, 0.57, 1.0, 1e-300]
                )
            if rng.random() < 0.05:
                row["target"] = rng.choice([None, 2, -1])
            rows.append(row)
    for model in TUNED_MODELS[:2]:
        rows += scores(20, run_id="equal/models=2", model=model)
        rows += scores(10, len(model), run_id="only rejections", model=model, target=0)
    rows += scores(5, run_id="nothing usable", probability=math.nan)
    rows += scores(8, run_id="only validation", holdout="validation")
    return rows + rng.choices(rows, k=30)


def _edge_case_timings(rng: random.Random) -> list[dict]:
    return [
        {
            "timing_id": timing_id,
            "run_id": rng.choice(["run", "only timings", ""]),
            "sweep_id": rng.choice([1, 1, 2, 3 + timing_id % 7]),
            "scaling_type": rng.choice(["strong", "strong", "weak", "weak", "other"]),
            "resource_level": rng.choice([2, 4, 8, 16]),
            "rows_processed": rng.choice([None, 0, -5, 1000, 50_000, 70_000]),
            "elapsed_seconds": rng.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 0.3, 1.5, 2.0]
            ),
            "measured_at": START,
        }
        for timing_id in range(120)
    ]


def _edge_case_fits() -> list[dict]:
    fits = [
        (1, "run", TUNED_MODELS[0], 1.5, "models/first"),
        (2, "run", TUNED_MODELS[0], 2.5, "models/again"),
        (3, "run", TUNED_MODELS[1], math.nan, "models/forest"),
        (4, "only fits", "baseline_forest", None, None),
    ]
    columns = ("fit_id", "run_id", "model", "training_seconds", "model_path")
    return [dict(zip(columns, fit, strict=True)) for fit in fits]


def _edge_case_terms() -> list[dict]:
    terms = [
        ("intercept", None, None, -4.1),
        ("a8", None, 190.0, 0.011),
        ("a15", None, None, 0.009),
        ("a15", None, math.nan, 0.001),
        ("debt_income_ratio_proxy", None, 0.2, -0.03),
        ("high_credit_limit_flag", None, None, 0.0),
        ("a9", "t", None, 1.3),
        ("a6", None, None, 9.0),
        ("no_such_feature", None, 1.0, 9.0),
        *(
            ("a6", category, None, 0.13 * i - 1)
            for i, category in enumerate(EDGE_CASE_CATEGORIES[1:])
        ),
    ]
    columns = ("feature", "category", "fill_value", "weight")
    return [
        dict(zip(columns, term, strict=True), term=str(i))
        for i, term in enumerate(terms)
    ]


def _edge_case_nodes() -> list[dict]:
    complete_tree = [
        (1, "a8", 200.0, None, True),
        (2, "a6", None, ["t", "it's", "", "é"], False),
        (3, "a15", 0.0, None, None),
        *((leaf, None, None, None, None) for leaf in range(4, 8)),
    ]
    tree_missing_child = [(1, "a9", None, ["t"], True), (3, "a1", None, None, True)]
    tree_missing_threshold = [(1, "a2", None, None, True), *complete_tree[1:]]
    trees = (
        complete_tree,
        tree_missing_child,
        tree_missing_threshold,
        complete_tree[1:],
    )
    columns = ("node_no", "feature", "threshold", "left_categories", "missing_left")
    nodes = [
        dict(zip(columns, node, strict=True), model=model, tree_no=tree_no)
        for model in (*TUNED_MODELS[1:], "another_model")
        for tree_no, tree in enumerate(trees)
        for node in tree
    ]
    return [
        node | {"node_id": i, "node_value": i % 13 / 13} for i, node in enumerate(nodes)
    ]
