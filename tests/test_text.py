"""Tests for reading tab-separated files. All malformed lines are synthetic."""

import os
import random
import re
from datetime import datetime

from cartcast.operators.events import normalize_events
from cartcast.plans.maintenance import StoredShop
from cartcast.sources.inputs import Inputs
from cartcast.sources.text import parse_catalog_lines, parse_log_lines
from tests.shop import CATALOG, VALID_LOG, create_df, line, rows_of

VALID_LINE = line(1, 2, 3, "abc", 4, "2014-12-20 10")


def reference_parse_line(text):
    fields = [] if text is None else text.removesuffix("\r").split("\t")
    if len(fields) != 6:
        return "bad_fields", None, None
    user_id, item_id, behavior, _, category_id, time = fields
    if not all(
        re.fullmatch("[0-9]+", value) and int(value) < 2**63
        for value in (user_id, item_id, category_id)
    ):
        return "bad_id", None, None
    if behavior not in ("1", "2", "3", "4"):
        return "bad_behavior", None, None
    time_match = re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2})", time)
    try:
        return "ok", int(user_id), datetime(*map(int, time_match.groups()))
    except (AttributeError, ValueError):
        return "bad_time", None, None


def generate_mutated_lines(count):
    rng = random.Random(7)
    for _ in range(count):
        chars = list(VALID_LINE)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", *'0123456789\t\r\n +-.:T"９\0']
            )
        yield "".join(chars)


def test_parse_log_lines_matches_python_reference(spark):
    edge_cases = [
        None,
        "",
        VALID_LINE + "\r",
        VALID_LINE + "\r\r",
        VALID_LINE + "\n",
        VALID_LINE + "\t",
        VALID_LINE * 3,
    ]
    edge_cases += [
        line(user_id, 2, 3, "", 4, "2014-12-20 10")
        for user_id in (2**63 - 1, 2**63, "0" * 40 + "7", "1e3", "-0", "")
    ]
    times = (
        "2016-02-29 23",
        "2015-02-29 00",
        "1900-02-29 00",
        "0000-01-01 00",
        "2014-03-09 02",
        "2014-12-20T10",
    )
    edge_cases += [line(1, 2, 3, "", 4, time) for time in times]
    raw_lines = [*edge_cases, *generate_mutated_lines(3000)]
    lines_df = create_df(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(raw_lines)],
        "catalog_lines",
    )
    actual = rows_of(parse_log_lines(lines_df), "line_no", "status", "user_id", "ts")
    assert actual == [
        (line_no, *reference_parse_line(text)) for line_no, text in enumerate(raw_lines)
    ]


def test_parse_catalog_lines_preserves_raw_geohash(spark):
    raw_lines = ["1\t Ab\t2\r", "1\t\t2", "1\tx", "x\ty\t2", '"1"\ty\t2']
    lines_df = create_df(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(raw_lines)],
        "catalog_lines",
    )
    assert rows_of(
        parse_catalog_lines(lines_df), "line_no", "status", "item_id", "item_geohash"
    ) == [
        (0, "ok", 1, " Ab"),
        (1, "ok", 1, None),
        (2, "bad_fields", None, None),
        (3, "bad_id", None, None),
        (4, "bad_id", None, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    large_file_lines = [f"line\r{index}" * (index % 4) for index in range(400)]
    files = {"a.txt": large_file_lines, "b.txt": ["only"], "c.txt": ["x", "y"]}
    (tmp_path / "log_lines").mkdir()
    for name, raw_lines in files.items():
        (tmp_path / "log_lines" / name).write_text("\n".join(raw_lines) + "\n")
    expected = [
        (name, line_no, text)
        for name, raw_lines in files.items()
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    assert (
        rows_of(Inputs(spark, tmp_path).table("log_lines").drop("closed_at"))
        == expected
    )


def test_text_shards_and_catalog_match_equivalent_tables(spark, tmp_path):
    (tmp_path / "behavior_log").mkdir()
    (tmp_path / "item_catalog").mkdir()
    for shard in range(5):
        raw_lines = [line(*row[:-1]) for row in VALID_LOG if row[-1] == shard] + [
            "user\titem",
            VALID_LINE + "\textra",
        ]
        (tmp_path / "behavior_log" / f"2014_log_{shard}.txt").write_text(
            "\r\n".join(raw_lines)
        )
    (tmp_path / "item_catalog" / "items.txt").write_text(
        "\n".join(line(*row) for row in CATALOG)
    )
    inputs = Inputs(spark, tmp_path)
    assert rows_of(normalize_events(inputs.log)) == rows_of(
        normalize_events(create_df(spark, VALID_LOG, "behavior_log"))
    )
    assert rows_of(inputs.catalog) == rows_of(create_df(spark, CATALOG, "item_catalog"))


def test_malformed_lines_are_quarantined_verbatim_and_late_lines_are_counted(
    spark, folder, tmp_path
):
    bad_id_line = line("x", 2, 3, "", 4, "2014-12-20 10")
    log_lines = [VALID_LINE, VALID_LINE + "\textra", bad_id_line, bad_id_line]
    lines_by_table = {
        "behavior_log": log_lines,
        "item_catalog": ["2\t\t4", "2,4"],
        "log_lines": [VALID_LINE],
    }
    for name, raw_lines in lines_by_table.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part [1].txt").write_text("\n".join(raw_lines))
    os.utime(
        tmp_path / "log_lines" / "part [1].txt", (0, datetime(2014, 12, 23).timestamp())
    )
    inputs = Inputs(spark, tmp_path)
    shop = StoredShop(folder)
    shop.take_in(inputs)
    shop.rollup.add_deliveries(inputs.table("log_lines"))
    assert rows_of(
        shop.rollup.invalid_rows(), "reason", "file_name", "line_text", "copies"
    ) == [
        ("bad_fields", "part [1].txt", VALID_LINE + "\textra", 1),
        ("missing_id", "part [1].txt", bad_id_line, 2),
    ]
    assert rows_of(folder.load("invalid_listings")) == [
        ("part [1].txt", "2,4", "bad_fields")
    ]
    assert rows_of(shop.rollup.deliveries.ledger(), "late_lines") == [(1,)]
