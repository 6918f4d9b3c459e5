"""Small test tables of edge-case values. All data, including the corrupt records, is synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill.presets import DISPLAY_ADS_SPEC
from tests.brute_force import encode_example, frame_record

NUMBERS = DISPLAY_ADS_SPEC.numbers
CATEGORIES = DISPLAY_ADS_SPEC.categories
SHARDS = (-2, 0, 1, 3, 4, 5, 6, 7, 8, 10, 11, 70_000)
# The NFC and NFD forms of one letter, and two tokens that sort differently in UTF-8 and UTF-16.
UNICODE_TOKENS = ("é", "é", "ｚ", "\U0001f600")
EDGE_CASE_TOKENS = (
    *("", " ", "a ", "A", "NULL", "NaN", "__MISSING__", "[UNK]", "1:a", "x" * 2000),
    *("it's", 'say "a,b"', "back\\slash", "${env:HOME}", "{x}", "`", *UNICODE_TOKENS),
)
INT = pa.int32()
LONG = pa.int64()
FLOATS = pa.list_(pa.float32())
TEXT = pa.string()
FEATURE_TYPES = dict.fromkeys(NUMBERS, INT) | dict.fromkeys(CATEGORIES, TEXT)
LINE_TYPES = dict(path=TEXT, line_no=LONG, line=TEXT)
TIMESTAMP = pa.timestamp("us")


def write_all_tables(output_dir):
    """Write every table to ``<output_dir>/<name>.parquet`` with its rows in random order."""
    builders = {
        train_log: dict(row_id=LONG, shard=INT, label=INT) | FEATURE_TYPES,
        test_log: dict(row_id=LONG) | FEATURE_TYPES,
        raw_lines: LINE_TYPES,
        csv_lines: LINE_TYPES,
        history_lines: LINE_TYPES,
        record_files: dict(path=TEXT, content=pa.binary()),
        search_log: dict(
            impression_id=LONG,
            shown_at=TIMESTAMP,
            received_at=TIMESTAMP,
            channel_id=TEXT,
        )
        | dict(ad_id=LONG, keyword=TEXT, ad_position=INT, clicked=INT),
        ad_catalog: dict(
            ad_id=LONG, biz_ctgr_nm=TEXT, biz_cd=TEXT, bid_keywords=pa.list_(TEXT)
        )
        | dict(headline_embedding=FLOATS),
        keyword_vectors: dict(keyword=TEXT, keyword_embedding=FLOATS),
        token_weights: dict(
            field=TEXT, token=TEXT, linear_weight=pa.float32(), embedding=FLOATS
        ),
        layer_weights: dict(layer=TEXT, unit=INT, bias=pa.float32(), weights=FLOATS),
        holdout_scores: dict(
            score_id=LONG, run_name=TEXT, fold=INT, label=INT, score=pa.float64()
        ),
    }
    for builder, column_types in builders.items():
        dice = random.Random(builder.__name__)
        rows = [dict(zip(column_types, row, strict=True)) for row in builder(dice)]
        dice.shuffle(rows)
        table = pa.Table.from_pylist(rows, pa.schema(column_types))
        pq.write_table(
            table, output_dir / f"{builder.__name__}.parquet", row_group_size=200
        )


def features(dice, shard=0):
    """Generate features covering every imputation strategy, null-rate class and edge-case token."""

    def maybe_null(value, null_rate):
        return None if dice.random() < null_rate else value

    def sample_count():
        return dice.choice([0, 0, 0, 1, 2, 3, 5, 8, 40, dice.randrange(200_000)])

    numbers = [
        maybe_null(sample_count(), 0.3),
        dice.choice([-(2**31), -3, -1, 0, 4, 5, 6, 7, None]),
        7,
        None,
        dice.choice([2**31 - 1, 2**31 - 2, 0]),
        maybe_null(sample_count(), 0.65),
        None if shard == 3 else sample_count(),
        maybe_null(dice.choice([-9, -8, -7, -6, 3]), 0.1),
        *(
            maybe_null(sample_count(), null_rate)
            for null_rate in (0, 0.05, 0.2, 0.5, 0.8)
        ),
    ]
    tokens = [
        dice.choice(["hot", f"{dice.randrange(400):x}", dice.choice(EDGE_CASE_TOKENS)]),
        None,
        maybe_null(dice.choice("ab"), 0.55),
        maybe_null(dice.choice(EDGE_CASE_TOKENS), 0.2),
        *(
            maybe_null(dice.choice(EDGE_CASE_TOKENS[i - 3 : i] or "ab"), 0.1)
            for i in range(22)
        ),
    ]
    return [*numbers, *tokens]


def label(dice):
    return dice.choice([0] * 12 + [1] * 5 + [None, 2, -1])


def train_log(dice):
    for row_id in range(-50, 2000, 4):
        shard = dice.choice([*SHARDS, *[4] * 5])
        row = shard, label(dice), *features(dice, shard)
        yield row_id, *row
        if row_id % 36 == 2:
            yield 2**62 + row_id, *row


def test_log(dice):
    for row_id in range(60):
        yield row_id, *features(dice)[:-1], f"unseen {row_id % 7}"
    yield 60, *[None] * 39


def numbered(path, lines, gap_after=math.inf):
    return [
        (path, line_no + 3 * (line_no > gap_after), line)
        for line_no, line in enumerate(lines, 1)
    ]


def raw_lines(dice):
    def make_line(**overrides):
        values = dict(
            zip(
                ("label", *DISPLAY_ADS_SPEC.fields),
                (dice.choice([0, 0, 1]), *features(dice)),
            )
        )
        return "\t".join(
            "" if v is None else str(v) for v in (values | overrides).values()
        )

    numeric_edge_cases = (
        "n/a",
        "2.5",
        "3.0",
        "007",
        "+7",
        "-0",
        " 7",
        "7 ",
        "2147483648",
        "٣",
        "-",
    )
    edge_case_lines = [
        "﻿" + make_line(),
        *(
            "",
            " \t ",
            "\t" * 39,
            "1",
            "0\t5",
            make_line() + "\t",
            make_line() + "\textra\tfields",
        ),
        *(make_line(i3=text) for text in numeric_edge_cases),
        *(make_line(label=text) for text in ("", "2", "+1", "x")),
        *[make_line()] * 2,
    ]
    yield from numbered(
        "part00/raw/part00.txt", edge_case_lines + [make_line() for _ in range(40)], 20
    )
    log_paths = (
        "part1/raw/part.txt",
        "part001/raw/part a+b%20*.txt",
        "part12/raw/parté@3.txt",
    )
    unmatched_paths = (
        "part2/raw/old/part2.txt",
        "part2/raw/notes.txt",
        "x/part2/raw/part2.txt",
        "_log.gz",
    )
    for path in (
        *log_paths,
        *unmatched_paths,
        "part2/raw/part2.txt.bak",
        "../part2/raw/part2.txt",
    ):
        yield from numbered(path, [make_line() for _ in range(30)])
    yield from numbered("part05/raw/part05.txt", ["", "\t"])


def csv_lines(dice):
    header = "clicked,ad_id,channel_id,keyword,ad_position,biz_ctgr_nm,bid"
    lines = [
        *(
            header,
            "1,7,web,shoes,1,sport,0.5",
            "",
            ",,,,,,",
            '"1","8","","a,""b""",2,é,1e-3',
        ),
        *(
            '0,9,web,"open,3,x,1',
            '0,9,web,in"side,3,x,1',
            '0,9,web,"a"b,3,x,1',
            " ",
            header,
        ),
        *(
            "0,9,web,k,3,x",
            "0,9,web,k,3,x,1,",
            "0, 9,web,k,3,x,1",
            "0,9,web, k ,3.0,x,1",
        ),
        *(
            f"0,{2**63},w,k,3,x,1",
            f"+0,{-(2**63)},w, k ,007,x,-2.5E2",
            "0,9,w,k,3,x,NaN",
        ),
    ]
    yield from numbered("export/batch1.csv", lines + dice.choices(lines, k=20), 9)
    yield from numbered("export/batch2.csv", [header])
    yield from (
        ("export/batch.3.csv", line_no, lines[1])
        for line_no in (2, 200_001, 200_002, 250_001)
    )


def history_lines(dice):
    first_lines = (
        "0.5,0.7",
        "0.25,",
        ",0.9",
        "nan,0.5",
        "inf,0.5",
        "0.4",
        "1e-1,nan",
        "",
        "x,y",
    )
    for run_name, num_files in (("long run", 60), ("short", 4)):
        for file_no in dice.sample(range(120), num_files):
            lines = [
                dice.choice([*first_lines, f"{dice.random()},{dice.random()}"]),
                "0.001,0.999",
            ]
            yield from numbered(f"{run_name}/fold0/history/history{file_no}.csv", lines)
    tied_paths = (
        "short/fold1/history/history7.csv",
        "short/fold1/history/history07.csv",
    )
    for i, path in enumerate(
        [*tied_paths, "short/fold1/evals/validation1.csv", "notes.txt"]
    ):
        yield path, 1, f"0.{i + 1},"


def record_files(dice):
    def make_record(**overrides):
        values = dict(zip(DISPLAY_ADS_SPEC.fields, features(dice)))
        example = {"label": ("int64", [dice.choice([0, 1, -5])])}
        example |= {n: ("float", [values[n]]) for n in NUMBERS if values[n] is not None}
        example |= {
            c: ("bytes", [values[c].encode()])
            for c in CATEGORIES
            if values[c] is not None
        }
        return frame_record(encode_example(example | overrides))

    def corrupt_byte(content, offset):
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    edge_case_records = [
        make_record(
            i1=("float", [math.nan]), extra=("int64", [1, 2**62, -1]), i2=(None, [])
        ),
        *(
            make_record(i1=("int64", [3])),
            make_record(i1=("float", [])),
            make_record(i1=("float", [1, 2])),
        ),
        *(
            make_record(c1=("bytes", [b"\xff"])),
            make_record(other=("bytes", [b"\xff", b""])),
        ),
        *(frame_record(b""), frame_record(b"\x0a\x05ab"), frame_record(b"\xff" * 12)),
    ]
    yield "sound/a.tfrecord", b"".join(make_record() for _ in range(12))
    yield "sound/_b c+%.gz", b"".join([*edge_case_records, make_record()])
    yield "empty", b""
    yield "cut/header", make_record() + make_record()[:7]
    yield "cut/payload", make_record() + make_record()[:-2]
    yield "wrong/length", make_record() + corrupt_byte(make_record(), 5) + make_record()
    yield "wrong/payload", corrupt_byte(make_record(), 20) + make_record()


KEYWORDS = ("shoes", "Shoes", " shoes", "", "a,b", "1:a", *UNICODE_TOKENS)


def search_log(dice):
    for impression_id in range(400):
        hours = dice.choice([dice.uniform(0, 12 * 24), 24 * dice.randrange(12)])
        shown_at = datetime.datetime(2024, 2, 25) + datetime.timedelta(hours=hours)
        received_at = shown_at + datetime.timedelta(
            hours=dice.choice([0, 0, 1, 30, 70, -30])
        )
        key_choices = (
            ["web", "app", "", None],
            [1, 1, 2, 3, 4, 5, 99, None],
            [*KEYWORDS, "new", None],
        )
        position = dice.choice([1, 1, 2, 3, 0, None])
        row = (
            impression_id,
            shown_at,
            received_at,
            *map(dice.choice, key_choices),
            position,
            label(dice),
        )
        yield from [row] * dice.choice([1] * 9 + [3])


def vector(dice, case_index):
    valid = [dice.uniform(-1, 1) for _ in range(8)]
    return [valid, valid, [None, math.nan, *valid[2:]], None, valid[:7], []][
        case_index % 6
    ]


def ad_catalog(dice):
    bid_keyword_lists = (
        None,
        [],
        [None],
        ["shoes", "shoes", None, "new"],
        [*KEYWORDS],
        ["x", "y"],
        [""],
    )
    for ad_id, keywords in enumerate(bid_keyword_lists):
        business_fields = dice.choice([("sport", "007"), ("", None), (None, "7")])
        yield ad_id, *business_fields, keywords, vector(dice, ad_id)


def keyword_vectors(dice):
    return [(keyword, vector(dice, i)) for i, keyword in enumerate(KEYWORDS)]


def weights(dice, count):
    return [dice.uniform(-0.3, 0.3) for _ in range(count)]


def token_weights(dice):
    for field in CATEGORIES:
        for token in sorted({"[UNK]", "hot", "a", *dice.sample(EDGE_CASE_TOKENS, 12)}):
            yield field, token, dice.uniform(-0.3, 0.3), weights(dice, 10)


def layer_weights(dice):
    shapes = dict(num_scale=(13, 10), num_shift=(13, 10), linear=(1, 13), head=(1, 1))
    shapes |= dict(
        cross1=(3, 39 * 39), cross2=(4, 39 * 3), cross3=(2, 39 * 4), cross_out=(1, 9)
    )
    shapes |= dict(deep1=(5, 390), deep2=(3, 5), deep_out=(1, 3))
    for layer, (num_units, num_inputs) in shapes.items():
        # Scale down the linear weights so the largest counts don't saturate every score at 0 or 1.
        scale = 1e-8 if layer == "linear" else 1
        for unit in range(num_units):
            yield layer, unit, dice.uniform(-0.3, 0.3), [
                scale * w for w in weights(dice, num_inputs)
            ]


def holdout_scores(dice):
    edge_case_scores = (0.0, 1.0, 0.25, 0.5, 1 / 9, 3 / 9, 100 / 199, None)
    for score_id in range(0, 2700, 3):
        score = dice.choice(
            [*edge_case_scores, *(round(dice.random(), 2) for _ in range(8))]
        )
        invalid_score = {1500: math.nan, 2403: 1.5}.get(score_id)
        yield score_id, "run/é *", score_id % 2, (
            1 if invalid_score else label(dice)
        ), invalid_score or score
    for i in range(30):
        yield 3 * i + 1, "constant", 0, i % 2, 0.3
        yield 3 * i + 2, *[("no clicks", 0, 0, 0.1), ("", -1, None, 0.5)][i % 2]
