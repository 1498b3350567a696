"""Test CSV ingestion and output, using synthetic files with many deliberately malformed lines."""

import csv
import math
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfcast.errors import MissingColumnsError
from shelfcast.plans.exploration import table_profile
from shelfcast.plans.ingest import (
    csv_header_check,
    load_requests_file,
    load_sales_tables,
    sales_csv_load,
)
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.outputs import JobOutput
from shelfcast.sources.sales_exports import SalesExportTable
from shelfcast.sources.schemas import SALES_CSV_FILES
from shelfcast.sources.workspace import create_small_df
from tests.support import as_tuples, assert_same_rows, read_published_csv
from tests.tables import write_tables

DAY = date(2024, 1, 2)
REQUIRED_COLUMNS = ["date", "item_id", "quantity", "store_id"]
HEADER = ",date,item_id,quantity,price_base,sum_total,store_id"
NULL_MARKERS = ("", "NA", "NaN", "null")

REORDERED_CSV_LINES = [
    "",
    'idx,store_id,note,"quantity",item_id,date,quantity',
    "",
    '7,4,"a, b",-.5,"x ""y"" ",2024-01-02,9',
]

BAD_LINES = {
    "0,2024-01-02,a,1,2,3": "wrong number of fields",
    "0,2024-01-02,a,1,2,3,4,": "wrong number of fields",
    " ": "wrong number of fields",
    "0,02.01.2024,a,1,2,3,4": "unreadable date",
    "0,2023-02-29,a,1,2,3,4": "unreadable date",
    "0,2024-01-02,a,1,2,3,4.0": "unreadable store_id",
    "0,2024-01-02,a,1,2,3,99999999999999999999": "unreadable store_id",
    '0,2024-01-02,a,"3,5",2,3,4': "unreadable quantity",
    "0,2024-01-02,a, 1,2,3,4": "unreadable quantity",
    "0,2024-01-02,a,1,2d,3,4": "unreadable price_base",
    "0,2024-01-02,a,1,inf,3,4": "unreadable price_base",
    "0,2024-01-02,a,1,2,1e999,4": "unreadable sum_total",
}

FILES = [
    (
        1,
        "offline",
        f"{HEADER}\n0,2024-01-02,00000047e007,1.5,2,3e0,4\n0,2024-01-02,00000047e007,1.5,2,3e0,4\n",
    ),
    (2, "online", "\r\n".join(REORDERED_CSV_LINES)),
    (3, "online", f'{HEADER}\n0,NA,null,NaN,,"",NA\n' + "\n".join(BAD_LINES)),
    (4, "offline", HEADER),
    (5, "offline", "date,item_id,Quantity, store_id\n2024-01-02,a,1,4"),
    (6, "offline", HEADER.replace(",", ";") + "\n0;2024-01-02;a;1;2;3;4"),
    (7, "online", ""),
    (8, "online", None),
]

EXPECTED_ROWS = [
    *[(1, "offline", DAY, "00000047e007", 4, 1.5, 2.0, 3.0)] * 2,
    (2, "online", DAY, 'x "y" ', 4, -0.5, None, None),
    (3, "online", None, None, None, None, None, None),
]


def test_header_check_reports_missing_columns(spark, tmp_path):
    result_df = csv_header_check(
        spark, write_tables(tmp_path, sales_csv_files=FILES + FILES[:2])
    )
    accepted = [
        (1, True, [], 2),
        (2, True, [], 1),
        (3, True, [], 1 + len(BAD_LINES)),
        (4, True, [], 0),
    ]
    rejected = [
        (5, False, ["date", "quantity", "store_id"], 1),
        (6, False, REQUIRED_COLUMNS, 1),
    ]
    assert_same_rows(
        result_df,
        [
            *accepted,
            *rejected,
            (7, False, REQUIRED_COLUMNS, 0),
            (8, False, REQUIRED_COLUMNS, 0),
        ],
    )


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_df = sales_csv_load(
        spark,
        write_tables(tmp_path / "early", sales_csv_files=FILES[:1] * 2),
        output_dir=output_dir,
    )
    assert_same_rows(initial_df, EXPECTED_ROWS[:2])

    all_files_dir = write_tables(tmp_path / "late", sales_csv_files=FILES)
    for _ in range(2):
        assert_same_rows(
            sales_csv_load(spark, all_files_dir, output_dir=output_dir), EXPECTED_ROWS
        )
    exports = SalesExportTable(spark, f"{output_dir}/loaded_sales")
    assert_same_rows(
        exports.quarantine(), [(3, text, reason) for text, reason in BAD_LINES.items()]
    )
    rejected = {
        "5": "date quantity store_id",
        **dict.fromkeys("678", " ".join(REQUIRED_COLUMNS)),
    }
    assert_same_rows(
        read_published_csv(tmp_path / "out" / "rejected_files")[1], rejected.items()
    )


@pytest.mark.parametrize("chunk_lines", [1, 2, 5])
def test_chunked_load_does_not_drop_or_duplicate_rows(spark, tmp_path, chunk_lines):
    exports = SalesExportTable(spark, str(tmp_path))
    exports.load(create_small_df(spark, FILES * 2, SALES_CSV_FILES.ddl), chunk_lines)
    assert_same_rows(exports.sales(), EXPECTED_ROWS)
    assert exports.quarantine().count() == len(BAD_LINES)


def reference_load_file(file_id: int, channel: str, content: str | None) -> list[tuple]:
    def parse_finite_float(text):
        if not math.isfinite(value := float(text)):
            raise ValueError(text)
        return value

    parsers = {"date": date.fromisoformat, "item_id": str, "store_id": int}
    parsers |= dict.fromkeys(
        ["quantity", "price_base", "sum_total"], parse_finite_float
    )
    header, *lines = [
        fields[1:]
        for fields in csv.reader(filter(None, re.split("\r?\n", content or "")))
    ] or [[]]
    rows = []
    for fields in lines if set(REQUIRED_COLUMNS) <= set(header) else []:
        try:
            non_null_fields = {
                name: text
                for name, text in zip(header, fields, strict=True)
                if text not in NULL_MARKERS
            }
            values = [
                parse(non_null_fields[name]) if name in non_null_fields else None
                for name, parse in parsers.items()
            ]
            rows.append((file_id, channel, *values))
        except ValueError:
            continue
    return rows


def test_csv_load_matches_reference_implementation(spark, medium_dir):
    files = set(as_tuples(pq.read_table(f"{medium_dir}/sales_csv_files.parquet")))
    assert_same_rows(
        sales_csv_load(spark, medium_dir),
        [row for file in files for row in reference_load_file(*file)],
    )


def test_requests_file_preserves_ids_and_flags_invalid_dates(spark, tmp_path):
    path = tmp_path / "requests.csv"
    lines = [
        "date;row_id;store_id;item_id",
        "1.9.2024;1;3;00000047e007",
        '31.11.2024;2;;" A;b "',
        ";3;4;NA",
        '"";4;4;',
    ]
    path.write_text("\n".join(lines))
    result_df = load_requests_file(spark, str(path), output_dir=str(tmp_path))
    invalid_date_fields = (False, None, None, None, None, None)
    valid_row = (1, "00000047e007", 3, True, date(2024, 9, 1), "2024-09-01", 2024, 9, 6)
    assert_same_rows(
        result_df,
        [
            valid_row,
            (2, " A;b ", None, *invalid_date_fields),
            (3, "NA", 4, *invalid_date_fields),
            (4, None, 4, *invalid_date_fields),
        ],
    )
    assert [row[0] for row in read_published_csv(tmp_path / "invalid_requests")[1]] == [
        "2",
        "3",
        "4",
    ]


def test_requests_file_without_required_columns_fails(spark, tmp_path):
    (tmp_path / "requests.csv").write_text("row_id;item_id\n1;a\n")
    with pytest.raises(
        MissingColumnsError,
        match="forecast_requests lacks required columns: store_id, date",
    ):
        load_requests_file(spark, str(tmp_path / "requests.csv"))


def test_export_with_unknown_schema_can_be_profiled(spark, tmp_path):
    (tmp_path / "markdowns.csv").write_text(",item_id,old price\n0,a,NA\n1,b,3\n")
    expected = [
        ("markdowns", "item_id", "string", 2, 2, 0),
        ("markdowns", "old price", "string", 2, 1, 1),
    ]
    assert_same_rows(
        table_profile(spark, str(tmp_path), tables=["markdowns"]), expected
    )


def test_malformed_lines_in_full_exports_are_counted_and_quarantined(
    spark, tmp_path, reports
):
    malformed_lines = {
        '1,2024-01-02,a,"1,5",2,3,4': "unreadable quantity",
        "2,2024-01-02,a,1.5,NA,oops,4": "unreadable sum_total",
        "3,02.01.2024,a,1,,3,4": "unreadable date",
        "4,2024-01-02,a,1,2,3": "wrong number of fields",
        "5,2024-01-02,a,1,5,2,3,4": "wrong number of fields",
    }
    (tmp_path / "offline_sales.csv").write_text(
        "\n".join([HEADER, "0,2024-01-02,a,1,2,3,4", *malformed_lines])
    )
    (tmp_path / "online_sales.csv").write_text(
        ",store_id,quantity,item_id,date,note\n5,4,2,b,2024-01-02\n"
    )
    history_df = load_sales_tables(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert_same_rows(history_df, [("offline", 0, DAY, "a", 4, 1.0, 2.0, 3.0)])
    assert history_df.count() == 1
    assert_same_rows(
        JobOutput(spark, f"{tmp_path}/out").read_table("unreadable_offline_sales"),
        malformed_lines.items(),
    )
    assert reports["unreadable_offline_sales"] == Counter(malformed_lines.values())
    assert reports["unreadable_online_sales"] == {"wrong number of fields": 1}


def test_malformed_request_is_counted_and_retained(spark, tmp_path, reports):
    (tmp_path / "forecast_requests.csv").write_text(
        "row_id;item_id;store_id;date\n1;a;four;1.9.2024\n"
    )
    assert_same_rows(
        Dataset(spark, str(tmp_path)).requests, [(1, "a", None, "1.9.2024")]
    )
    assert reports["unreadable_forecast_requests"] == {"unreadable store_id": 1}


def test_dataset_reads_directory_of_csv_exports(spark, tmp_path):
    (tmp_path / "offline_sales.csv").write_text(
        f"{HEADER}\n0,2024-01-02,00000047e007,1.5,NA,,4\n"
    )
    (tmp_path / "online_sales.csv").write_text(
        "idx,store_id,note,quantity,item_id,date\n5,4,hi,2,b,2024-01-02\n"
    )
    (tmp_path / "stores.csv").write_text(
        ',store_id,format,city\n0,4,Mini,"Ash, North"\n'
    )
    dataset = Dataset(spark, str(tmp_path))
    expected = [
        ("offline", 0, DAY, "00000047e007", 4, 1.5, None, None),
        ("online", 5, DAY, "b", 4, 2.0, None, None),
    ]
    assert_same_rows(dataset.history, expected)
    assert_same_rows(dataset.stores, [(4, "Mini", "Ash, North", None)])


def test_loaded_export_is_not_reparsed(spark, tmp_path):
    for name in ("offline_sales", "online_sales"):
        (tmp_path / f"{name}.csv").write_text(
            f"{HEADER}\n0,2024-01-02,a,2,3,6,1\n1,2024-01-02,a,x,3,6,1\n"
        )
    loaded_df = load_sales_tables(spark, str(tmp_path))
    assert not any(path.endswith(".csv") for path in loaded_df.inputFiles())
    assert_same_rows(
        loaded_df.select("line_id", "date", "quantity"), [(0, DAY, 2.0)] * 2
    )
