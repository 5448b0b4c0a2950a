"""Compare multiline quoted CSV parsing with Python's csv reader across input splits. All records are synthetic."""

import csv
import gzip
import io
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from oresift.sources import csv_files, csv_kernel
from oresift.sources.csv_files import read_quoted_csv
from tests.comparison import assert_rows_equal

COLUMN_NAMES = ["a", "b", "c"]
FIELDS = [
    "",
    '""',
    "plain",
    '5" disk',
    '"x,y"',
    '"two\nlines"',
    '"a\r\nb"',
    '"\n\n"',
    '"say ""hi""\n"',
    '"q"r',
    "é🙂\\",
]


def reference_parse_csv(text):
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        tuple(value or None for value in [*record, "", ""][:3]) for record in records
    ]


def make_mixed_csv(n_records, line_ending="\n"):
    """Build CSV text with mixed quoting, blank lines, short and long records, and CSV embedded in a quoted field."""
    rng = random.Random(n_records)
    lines = [
        ",".join([str(n), *rng.choices(FIELDS, k=rng.choice([0, 2, 2, 2, 3]))])
        for n in range(n_records)
    ]
    lines[5:5] = ["", 'nested,"' + "1,2,3\n" * 150 + '",end']
    return line_ending.join(["a,b,c", *lines])


@pytest.fixture
def split_into(configure):
    configure({"spark.sql.files.openCostInBytes": "1"})
    return lambda split_bytes: configure(
        {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


@settings(max_examples=400, deadline=None)
@given(st.text('a,"\n\r', max_size=40), st.integers(1, 5))
def test_parser_matches_python_csv_for_any_batch_size(body, batch_size):
    # The trailing lines leave the parser outside quotes, whether or not the body ends inside them.
    text = f'a,b,c\n{body}\nx"x\n'
    lines = [
        {"file": 1, "start": 0, "text": line}
        for line in text.encode().split(b"\n")[:-1]
    ]
    batches = (
        pa.RecordBatch.from_pylist(lines[i : i + batch_size])
        for i in range(0, len(lines), batch_size)
    )
    parsed = csv_kernel.RecordParser(COLUMN_NAMES, COLUMN_NAMES).splits(
        batches, {(1, 0): False}
    )
    rows = [tuple(row.values()) for batch in parsed for row in batch.to_pylist()]
    assert sorted(rows, key=repr) == sorted(reference_parse_csv(text), key=repr)


@pytest.mark.parametrize(("split_bytes", "ending"), [(333, "\n"), (701, "\r\n")])
def test_single_file_is_read_in_parallel(
    spark, write_file, split_into, configure, split_bytes, ending
):
    split_into(split_bytes)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    text = make_mixed_csv(250, ending)
    df = read_quoted_csv(
        spark, write_file("one file %.csv", f"\ufeff{text}"), small_file_bytes=0
    )
    rows = df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted((row[:3] for row in rows), key=repr) == sorted(
        reference_parse_csv(text), key=repr
    )
    assert (
        max(
            len(list(partition))
            for _, partition in itertools.groupby(rows, lambda row: row[3])
        )
        < len(rows) / 5
    )


def test_oversized_record_is_read_intact_with_one_extra_scan(
    spark, write_file, split_into, monkeypatch
):
    split_into(300)
    scans, find_edges = [], csv_files._find_edges
    monkeypatch.setattr(
        csv_files,
        "_find_edges",
        lambda *args: scans.append(args[2]) or find_edges(*args),
    )
    text = make_mixed_csv(20)
    df = read_quoted_csv(
        spark, write_file("in.csv", text), small_file_bytes=0, usual_record_bytes=100
    )
    assert_rows_equal(df, reference_parse_csv(text))
    assert len(scans) == 2


def test_second_scan_reuses_input_splits_after_config_change(
    spark, write_file, split_into
):
    split_into(400)
    text = make_mixed_csv(30)
    df = read_quoted_csv(spark, write_file("in.csv", text), small_file_bytes=0)
    split_into(170)
    assert_rows_equal(df, reference_parse_csv(text))


def test_header_and_unclosed_quote_can_span_splits(spark, write_file, split_into):
    split_into(12)
    path = write_file(
        "in.csv", 'id,"a long name\non two lines"\n1,x\n2,"never\nclosed,at\nall\n'
    )
    df = read_quoted_csv(spark, path, small_file_bytes=0)
    assert df.columns == ["id", "a long name\non two lines"]
    assert_rows_equal(df, [("1", "x"), ("2", "never\nclosed,at\nall\n")])


def test_reads_small_large_compressed_and_empty_files(
    spark, write_file, tmp_path, split_into
):
    split_into(2000)
    texts = {
        "large": make_mixed_csv(300),
        "small": make_mixed_csv(10, "\r"),
        "header": "A,B,C",
    }
    for name, text in {**texts, "empty": ""}.items():
        write_file(f"in/{name}.csv", text)
    (tmp_path / "in/packed.csv.gz").write_bytes(
        gzip.compress(b'a,b,c\n\xff,x,"y\nz"\n')
    )
    df = read_quoted_csv(
        spark, str(tmp_path / "in"), ["C", "a", "absent"], small_file_bytes=3000
    )
    assert_rows_equal(
        df,
        [
            ("\ufffd", "y\nz"),
            *(
                (a, c)
                for text in texts.values()
                for a, _, c in reference_parse_csv(text)
            ),
        ],
    )


def test_rejects_file_with_mismatched_header(spark, write_file, tmp_path):
    write_file("in/one.csv", "a,b,c\n1,2,3\n")
    write_file("in/other.csv", "b,a,c\n2,1,3\n")
    with pytest.raises(PythonException, match="has the header"):
        read_quoted_csv(spark, str(tmp_path / "in")).collect()
