"""Small test tables covering edge cases. All rows, including malformed lines, are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from clickstat.roles import CLICK_LOG

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# The full-width letter sorts before the emoji in UTF-8, but after it in UTF-16.
EDGE_CASE_TOKENS = [
    "",
    " ",
    "A",
    "a",
    "a ",
    "NULL",
    "NaN",
    "rare",
    '"q"',
    "it's",
    "\\",
    "ｑ",
    "😀",
    "${x}",
]
LOG_START = datetime(2025, 3, 7, 22)
FEED_START = datetime(2025, 3, 10, 22)

_TYPES = {
    **dict.fromkeys(["shown_at", "received_at", "reported_at"], pa.timestamp("us")),
    **dict.fromkeys(CLICK_LOG.label_and_numeric, pa.int32()),
    **dict.fromkeys(CLICK_LOG.categorical, pa.string()),
}


def _make_features(rng, drifted=False):
    row = {}
    for i, name in enumerate(CLICK_LOG.numeric):
        value = int(rng.expovariate(1 / (1 + i * 3))) + drifted
        row[name] = None if rng.random() < 0.02 * i else value
    for i, name in enumerate(CLICK_LOG.categorical):
        token = f"t{int(rng.paretovariate(0.4 + i % 4)) + drifted}"
        row[name] = None if rng.random() < 0.05 * (i % 3) else token
    row["i1"] = rng.choice([-2, -1, 2, 10, -70_000, 70_000])
    row["i4"] = rng.choice([INT_MIN, INT_MAX, INT_MAX, 0, rng.randrange(10**9)])
    row["i5"] = rng.choice([7, 7, 7, None])
    row["i6"] = INT_MAX - 1000 * rng.randrange(1000)
    row["c1"] = "hot" if rng.random() < 1 / 3 else row["c1"]
    row["c2"] = rng.choice(EDGE_CASE_TOKENS)
    row["c3"] = rng.choice(["ｑ", "😀", "", "ｑ", "😀", "", "z"])
    row["c8"] = rng.choice(["x", "y", "z", "new"] if drifted else ["x", "y", "z"])
    row["c19"] = rng.choice([None, None, "p", "q", "r"])
    row["c21"] = rng.choice([None, "flag"])
    row["c22"] = rng.choice(
        ["rare", "rare", "rare", "it's", "it's", "${x}", "${x}", "w", "\\"]
    )
    row["c23"] = "long" * 15_000 if rng.random() < 0.01 else "short"
    return row


def _make_impressions(rng):
    rows = []
    for i in range(600):
        row = dict(rows[0]) if i % 9 == 8 else _make_features(rng)
        click_probability = 0.15 + 0.4 * (row["c1"] == "hot") + 0.2 * (row["i1"] > 0)
        label = (
            int(rng.random() < click_probability)
            if i % 25
            else rng.choice([None, -1, 2])
        )
        shown_at = LOG_START + timedelta(minutes=5 * i) if i % 40 else None
        rows.append(
            row | {"impression_id": 7 * i - 50, "shown_at": shown_at, "label": label}
        )
    return rows


def _make_feed(rng):
    rows = []
    for i in range(150):
        row = dict(rows[0]) if i % 7 == 6 else _make_features(rng, drifted=True)
        shown_at = FEED_START + timedelta(minutes=15 * i)
        delay = timedelta(seconds=rng.choice([-5, 0, 2, 3600, 3600.000001, 90_000]))
        metadata = {
            "impression_id": 7 * i - 50 if i < 5 else 10**12 + i,
            "request_id": rng.choice([None, 1, 1, 1, i // 2, i]),
            "shown_at": shown_at if i % 20 != 19 else None,
            "received_at": shown_at + delay,
        }
        rows.append(row | metadata)
    rows[10] |= dict.fromkeys(CLICK_LOG.features)
    return rows + rng.sample(rows, 20) + [rows[7]] * 80


def _make_reports(rng, impressions, feed):
    rows = []
    for i in range(400):
        impression = rng.choice(feed if i % 8 else impressions)
        delay = timedelta(
            seconds=rng.choice([-0.000001, 0, 60, 60, 3600, 3600.000001, 200_000])
        )
        rows.append(
            {
                "report_id": i,
                "impression_id": rng.choice(
                    [impression["impression_id"]] * 18 + [None, -999]
                ),
                "reported_at": (impression["shown_at"] or FEED_START) + delay,
                "label": rng.choice([1, 1, 1, 1, 0, 0, 0, None, -1]),
            }
        )
    return rows + rng.sample(rows, 40)


def _make_log_lines(rng):
    def make_line(**overrides):
        row = _make_features(rng) | {"label": int(rng.random() < 0.3)} | overrides
        return "\t".join(
            "" if row[name] is None else str(row[name]) for name in CLICK_LOG.columns
        )

    numeric_cases = [
        "x",
        "1.5",
        "1e3",
        " 7 ",
        "+12",
        "-0",
        "007",
        "4300000000",
        "٣",
        "\x0b7",
        "7\x85",
    ]
    lines = [make_line() for _ in range(260)]
    lines += [
        make_line(i2=text)
        for text in [*numeric_cases, " ", "-", "0" * 30 + "5", str(INT_MAX + 1)]
    ]
    lines += [make_line(label=text) for text in ["", "2", "-1", " +1 ", "yes"]]
    lines += [
        "",
        " \t ",
        "\t" * 39,
        "1",
        make_line()[:60],
        make_line() + "\t",
        make_line() + make_line(),
    ]
    lines += [
        "\t".join(CLICK_LOG.columns),
        make_line().replace("\t", ","),
        make_line(c0='"open'),
    ]
    lines += [
        make_line() + "\r",
        make_line(c5="a\nb"),
        make_line(c6="a\r\n1"),
        make_line(c7="a\u2028b"),
    ]
    lines += [lines[0]] * 30
    file_names = [
        "day.tsv",
        "day.tsv",
        "Day.tsv",
        "",
        "_a b+c%41.tsv",
        "dir/é=*.parts",
        "漢" * 90,
    ]
    return [
        {"line_id": i, "file_name": rng.choice(file_names), "line": text}
        for i, text in enumerate(lines)
    ] + [{"line_id": -1, "file_name": "only-blank.tsv", "line": " "}]


def _make_model_terms(rng):
    def make_term(model, feature, token=None, center=0.3, spread=0.5):
        key_fields = {"model_name": model, "feature": feature, "token": token}
        if_null = rng.choice([0.0, 1.0, 0.25])
        weight = rng.gauss(0, 0.15)
        return key_fields | {
            "if_null": if_null,
            "center": center,
            "spread": spread,
            "weight": weight,
        }

    rows = []
    for model, num_tokens in {"live": 3, "candidate": 6, "wide": 40}.items():
        rows += [
            make_term(model, "bias"),
            make_term(model, "unknown"),
            make_term(model, "c0"),
        ]
        rows += [
            make_term(model, "i0", spread=0.0),
            make_term(model, "i2", "second", spread=-9.0),
        ]
        rows += [
            make_term(model, "i1", spread=10.0),
            make_term(model, "i4", spread=1e9),
        ]
        rows += [
            make_term(model, name, center=5.0, spread=20.0)
            for name in ("i2", "i3", "i11", "i12")
        ]
        rows += [
            make_term(model, "c2", token) for token in EDGE_CASE_TOKENS[:num_tokens]
        ]
        for i, name in enumerate(CLICK_LOG.categorical[:-2]):
            tokens = [f"t{n}" for n in range(1, num_tokens + 1)] + ["rare"] * (
                i % 3 != 2
            )
            rows += [
                make_term(model, name, t, spread=rng.choice([0.4, 0.5, 0.0]))
                for t in tokens
            ]
    return rows


def _make_signed_examples(rng):
    rows = []
    for example_id in range(60):
        i0, c0 = rng.randrange(10), rng.randrange(2)
        label = 1 if i0 + 3 * c0 + rng.gauss(0, 2) > 6 else -1
        features = {"i0": i0, "i1": 4, "c0": c0, "c1": 1 - c0}
        rows.append({"example_id": example_id, "label": label} | features)
    return rows


def write_edge_case_tables(output_dir):
    """Write one Parquet file per table to ``output_dir``, in shuffled row order."""
    rng = random.Random(11)

    def write_table(name, rows, *leading_cols):
        columns = [
            *leading_cols,
            *(column for column in rows[0] if column not in leading_cols),
        ]
        types = {} if name == "signed_examples" else _TYPES
        shuffled = rng.sample(rows, len(rows))
        table = pa.table(
            {c: pa.array([row[c] for row in shuffled], types.get(c)) for c in columns}
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    impressions = _make_impressions(rng)
    feed = _make_feed(rng)
    write_table("impressions", impressions, "impression_id", "shown_at", "label")
    write_table(
        "impression_feed",
        feed,
        "impression_id",
        "request_id",
        "shown_at",
        "received_at",
    )
    write_table("label_reports", _make_reports(rng, impressions, feed))
    write_table("log_lines", _make_log_lines(rng))
    write_table("model_terms", _make_model_terms(rng))
    write_table("signed_examples", _make_signed_examples(rng))
    slots = [slot for slot in (-1, *range(100), 10**10) if slot not in (3, 50)]
    write_table(
        "start_weights", [{"slot": slot, "weight": rng.gauss(0, 1)} for slot in slots]
    )
