"""Large CSV files, read by many tasks. All content, the damaged files too, is made up for the tests."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest

from backpay.errors import DataQualityError, SettingsError
from backpay.plans import deliveries, exports
from backpay.sources.csv_tables import read_csv_with_row_ids
from backpay.sources.formats.delimited import parse_csv_rows, parse_csv_sheet
from backpay.sources.formats.quote_scan import pack_lines
from backpay.sources.split_csv import read_csv_records
from backpay.sources.storage import materialize
from tests.sample_files import write_folder
from tests.support import read_csv_folder, get_physical_plan, rows, write_tables

UNCLOSED_QUOTE_CSV = b'a,b\n1,"oops\n2,3\n4,5\n'


def force_split_size(size: int, monkeypatch) -> list[int]:
    """Cut CSV files, but not the scratch tables, into tiny splits. The list gets the tasks of each read."""
    tasks = []
    setting = "spark.sql.files.maxPartitionBytes"

    def store(df, label: str):
        if label != "csv-lines":
            return materialize(df, label)
        df.sparkSession.conf.set(setting, size)
        try:
            tasks.append(df.rdd.getNumPartitions())
            return materialize(df, label)
        finally:
            df.sparkSession.conf.unset(setting)

    monkeypatch.setattr("backpay.sources.split_csv.materialize", store)
    monkeypatch.setattr("backpay.sources.files.SPLIT_BYTES", 0)
    return tasks


def random_csv_bytes(rng: random.Random, length: int) -> bytes:
    """Text that is thick with quotes, commas and both line endings, in any order."""
    pieces = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "N/A",
        "\\",
        "\0",
    ]
    return "".join(rng.choices(pieces, k=length)).encode()


@pytest.fixture(scope="module")
def messy_files(tmp_path_factory) -> str:
    rng = random.Random(5)
    files = {
        f"maine/{n}.csv": rng.choice([b"", b"\xef\xbb\xbf"])
        + random_csv_bytes(rng, rng.randrange(1, 40))
        for n in range(25)
    }
    files |= {
        "maine/a [1]*, 100%.CSV": b'h,i\r\n"'
        + b"long\n\n" * 30
        + b'",x,cut\r\nshort\r\n\r',
        "maine/unclosed.csv": UNCLOSED_QUOTE_CSV,
        "maine/latin.csv": b"name\n" + b"fine\n" * 20 + b"caf\xe9\n",
        "maine/blank.csv": b"\n\r\n\n",
        "maine/_hidden.csv": b"a\nb",
    }
    return write_folder(tmp_path_factory.mktemp("messy"), files)


@pytest.mark.parametrize(
    "job, split_size",
    [(exports.read_csv_exports, 11), (deliveries.stack_export_files, 40)],
)
def test_splits_give_the_rows_and_problems_of_whole_files(
    spark, messy_files, tmp_path, monkeypatch, job, split_size
):
    def read(name: str):
        found = rows(job(spark, "unused", str(tmp_path / name), files_dir=messy_files))
        reported = read_csv_folder(tmp_path / name / job.__name__ / "problems")
        return found, {
            record["file_name"]: record["problem"].split(":")[0] for record in reported
        }

    whole = read("whole")
    tasks = force_split_size(split_size, monkeypatch)
    assert read("split") == whole and tasks
    assert (
        len(whole[0]) > 30
        and whole[1]["maine/unclosed.csv"]
        == whole[1]["maine/latin.csv"]
        == "unreadable"
    )


def test_one_file_is_read_by_many_tasks_and_whole_lines_are_not_shuffled(
    spark, tmp_path, monkeypatch
):
    records = [
        ["id", "note"],
        *(
            [str(n), f'line\n"{n}",\nend' if n % 7 == 0 else "plain"]
            for n in range(3_000)
        ),
    ]
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows(records)
    tasks = force_split_size(3_000, monkeypatch)
    found = read_csv_records(spark, [str(tmp_path)])
    assert tasks[0] > 10
    assert rows(found.records, "row_no", "cells") == list(enumerate(records))
    assert rows(found.files, "n_records", "problem") == [(len(records), None)]
    assert get_physical_plan(found.records).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "block_bytes, number_empty_lines", [(1, True), (60, False), (60, True)]
)
def test_records_do_not_depend_on_the_blocks(
    spark, tmp_path, monkeypatch, block_bytes, number_empty_lines
):
    rng = random.Random(block_bytes)
    cells = ["", "plain", "é", "a,b", '"', "\n", "x\r\n\r\ny", '"\n",']
    records = [
        rng.choices(cells, [5, 20, 5, 2, 1, 1, 1, 1], k=rng.randrange(4))
        for _ in range(600)
    ]
    text = io.StringIO(newline="")
    csv.writer(text).writerows(records)
    monkeypatch.setattr("backpay.sources.split_csv.BLOCK_BYTES", block_bytes)
    force_split_size(900, monkeypatch)
    found = read_csv_records(
        spark,
        [write_folder(tmp_path, {"a.csv": text.getvalue().encode()})],
        number_empty_lines,
    )
    numbered = enumerate(records if number_empty_lines else filter(None, records))
    assert rows(found.records, "row_no", "cells") == [
        (row_no, record) for row_no, record in numbered if record
    ]


def test_plain_lines_share_a_block_and_a_record_of_several_lines_has_its_own():
    lines = [b'1,"a,b"', b"2,c", b"3,d", b'4,"e', b"", b'f"', b"5,g"]
    batch = pa.record_batch(
        {"file_key": [1] * len(lines), "split_start": [0] * len(lines), "line": lines}
    )
    (blocks,) = pack_lines([batch], 4_096, number_empty_lines=False)
    assert blocks["text"].to_pylist() == [
        b'1,"a,b"',
        b"2,c\n3,d",
        b'4,"e\n\nf"',
        b"5,g",
    ]
    courses = blocks["if_outside"].to_pylist()
    assert [(c["n_before"], c["is_one_record"]) for c in courses] == [
        (0, False),
        (1, False),
        (3, True),
        (4, False),
    ]
    assert not any(course["continues"] or course["goes_on"] for course in courses)


def test_the_scan_counts_records_and_open_quotes_as_a_reader_of_the_whole_file_does():
    rng = random.Random(7)
    texts = [random_csv_bytes(rng, rng.randrange(1, 30)) + b"\n" for _ in range(1_000)]
    lines = pa.Table.from_pylist(
        [
            {"file_key": key, "split_start": 0, "line": line}
            for key, text in enumerate(texts)
            for line in text.split(b"\n")[:-1]
        ]
    )
    blocks = pa.Table.from_batches(
        pack_lines(lines.to_batches(50), 16, number_empty_lines=False)
    )
    last_blocks = {block["file_key"]: block for block in blocks.to_pylist()}
    for key, text in enumerate(texts):
        for case, lead in (("if_outside", b""), ("if_inside", b'"x')):
            course = last_blocks[key][case]
            if course["goes_on"]:
                with pytest.raises(csv.Error, match="inside quotes"):
                    list(parse_csv_rows(lead + text, ()))
            else:
                assert course["n_finished"] == len(
                    list(parse_csv_rows(lead + text, ()))
                )


def test_a_lone_carriage_return_at_the_end_of_a_file_has_a_row_id_of_its_own(
    spark, tmp_path
):
    folder = write_folder(
        tmp_path, {"1.csv": b"a\n1\n\r", "2.csv": b"a\n2\n\r\n", "3.csv": b"a\n3"}
    )
    assert rows(read_csv_with_row_ids(spark, folder), "row_id", "a") == [
        (0, "1"),
        (1, "\r"),
        (2, "2"),
        (3, "3"),
    ]


def test_a_header_is_found_across_splits_by_a_filter_in_the_scan(
    spark, tmp_path, monkeypatch, capsys
):
    heading = 'a "long"\n,heading\n' * 5
    header = 'id,"{}"\r\n'.format(heading.replace('"', '""'))
    folder = write_folder(
        tmp_path, {"late.csv": b"\n" * 40 + header.encode() + b'1,"x\ny"\n' * 10}
    )
    force_split_size(16, monkeypatch)
    found = read_csv_records(spark, [folder])
    assert rows(found.headers, "header") == [(["id", heading],)]
    assert rows(found.files, "n_records") == [(11,)]
    found.headers.explain("formatted")
    assert (
        capsys.readouterr().out.count(
            "Or(EqualTo(if_outside.n_before,0),EqualTo(if_inside.n_before,0))"
        )
        == 2
    )


@pytest.mark.parametrize("data", [UNCLOSED_QUOTE_CSV, b'"', b'a\n"b""', b'a,"\n'])
def test_the_end_of_a_file_inside_quotes_is_an_error(data):
    with pytest.raises(csv.Error, match="inside quotes"):
        list(parse_csv_sheet(data))


def test_stray_quotes_that_open_no_field_are_text():
    assert list(parse_csv_sheet(b'5" nail,"a"b",""\n"x\ny"')) == [
        (0, ['5" nail', 'ab"']),
        (1, ["x\ny"]),
    ]


def test_an_unclosed_quote_gives_no_rows_is_reported_and_stops_a_strict_run(
    spark, tmp_path
):
    files = {"csv": UNCLOSED_QUOTE_CSV, "csv.gz": gzip.compress(UNCLOSED_QUOTE_CSV)}
    tables = write_tables(
        tmp_path,
        export_files=[
            {"state_name": "Maine", "file_format": k, "file_bytes": data}
            for k, data in files.items()
        ],
        raw_files=[
            {"file_path": f"maine/a.{kind}", "file_bytes": data}
            for kind, data in files.items()
        ],
    )
    assert exports.read_csv_exports(spark, tables).isEmpty()
    assert (
        rows(deliveries.audit_deliveries(spark, tables), "status", "n_rows")
        == [("unreadable", 0)] * 2
    )
    with pytest.raises(DataQualityError, match="inside quotes"):
        exports.read_csv_exports(spark, tables, strict=True)


def test_a_table_of_several_files_is_numbered_through_and_checked(spark, tmp_path):
    files = {
        "1.csv": b'a,b\n1,"x\ny"\n\n2\n',
        "2.csv.gz": gzip.compress(b'a,b\r\n3,""\r\n'),
        "3.csv": b"a,b",
    }
    folder = write_folder(tmp_path, files)
    assert rows(read_csv_with_row_ids(spark, folder), "row_id", "a", "b") == [
        (0, "1", "x\ny"),
        (1, "2", None),
        (2, "3", None),
    ]
    with pytest.raises(SettingsError, match="4.csv"):
        read_csv_with_row_ids(spark, write_folder(tmp_path, {"4.csv": b"b,a\n"}))
    with pytest.raises(DataQualityError, match="4.csv is unreadable"):
        read_csv_with_row_ids(
            spark, write_folder(tmp_path, {"4.csv": UNCLOSED_QUOTE_CSV})
        )
