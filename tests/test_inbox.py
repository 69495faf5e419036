"""Tests for parsing scanner exports. The malformed lines are synthetic."""

import csv
import io
import random

from floorstats.sources.inbox import ExportLayout, Inbox, parse_exports
from tests.support.example import export_row
from tests.support.tables import make_dataframe, collect_sorted_rows

VALID_LINE = "L1,p,ACME,B,A,2024-01-15 08:00:00,ANA"


def parse_uploads(spark, inbox_dir, *uploads, **layout_options):
    inbox = Inbox(spark, str(inbox_dir))
    inbox.hand_in(make_dataframe(spark, "export_files", uploads))
    return parse_exports(inbox.text(), ExportLayout(**layout_options))


def test_assigns_first_matching_reject_reason(spark, tmp_path):
    cases = {
        VALID_LINE: None,
        VALID_LINE + "\r": None,
        VALID_LINE + ",": "field_count",
        ",,,": "field_count",
        " ": "field_count",
        '"",p,ACME,B,A,never,ANA': "missing",
        VALID_LINE.replace("01-15", "02-30"): "bad_time",
        VALID_LINE.replace("2024", "0000"): "bad_time",
        VALID_LINE.replace(":00,", ":00.5,"): "bad_time",
        VALID_LINE.replace("2024", " 2024"): "bad_time",
    }
    parsed_df = parse_uploads(
        spark,
        tmp_path,
        export_row(1, "dest", "", *cases),
        export_row(2, "Dest?", VALID_LINE),
    )
    assert collect_sorted_rows(
        parsed_df, "load_id", "line_no", "kind", "reject_reason", "text"
    ) == [
        *(
            (1, n, "dest", reason, reason and line)
            for n, (line, reason) in enumerate(cases.items(), 3)
        ),
        (2, 2, "Dest?", "kind", VALID_LINE),
    ]
    assert set(
        collect_sorted_rows(parsed_df.dropna(subset="reject_reason"), "lpn", "username")
    ) == {(None, None)}


def test_malformed_line_does_not_affect_adjacent_lines(spark, tmp_path):
    upload = export_row(
        1, "dest", 'L1,"open quote,x', VALID_LINE, "L1,lone\rreturn", VALID_LINE
    )
    valid_df = parse_uploads(spark, tmp_path, upload).filter("reject_reason IS NULL")
    assert collect_sorted_rows(valid_df, "line_no", "product") == [(3, "p"), (5, "p")]


def test_very_wide_line_is_rejected_unless_delimiters_are_quoted(spark, tmp_path):
    commas = "," * 25_000
    wide_lines = commas, f'"a,"b{commas}z"', VALID_LINE.replace(",p,", f',"{commas}",')
    parsed_df = parse_uploads(
        spark, tmp_path, export_row(1, "dest", VALID_LINE, *wide_lines, VALID_LINE)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(parsed_df, "line_no", "reject_reason")
    ]
    assert reasons == [None, "field_count", "field_count", None, None]


def test_properly_quoted_fields_round_trip(spark, tmp_path):
    rng = random.Random(5)

    def generate_field() -> str:
        return "".join(
            rng.choices("a\",\\' \t#;ñ𝒵\ufeff\u2028\x00\x85", k=rng.randint(1, 4))
        )

    timestamp = "2024-09-08 00:30:00"
    records = [
        (
            *(generate_field() for _ in range(5)),
            timestamp,
            generate_field(),
            generate_field(),
        )
        for _ in range(2_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = parse_uploads(spark, tmp_path, export_row(1, "box", buffer.getvalue()))
    assert [row[3:11] for row in collect_sorted_rows(parsed_df)] == records


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [
        "" if n % 7 == 0 else VALID_LINE.replace("L1", str(n)) for n in range(2, 1_500)
    ]
    parsed_df = parse_uploads(
        spark, tmp_path, export_row(1, "dest", *lines), export_row(-2, "dest", *lines)
    )
    assert (
        Inbox(spark, str(tmp_path)).text().select("split_start").distinct().count() > 10
    )
    assert collect_sorted_rows(parsed_df, "load_id", "line_no", "lpn") == [
        (load_id, n, str(n)) for load_id in (-2, 1) for n in range(2, 1_500) if n % 7
    ]


def test_parses_custom_export_layout(spark, tmp_path):
    fields = ("moved_at", "shift no.", "username", "lpn")
    parsed_df = parse_uploads(
        spark,
        tmp_path,
        export_row(
            1, "box", "08/09/2024 00:30;2;ANA;L,1", "2024-09-08 00:30:00;2;ANA;L2"
        ),
        delimiter=";",
        fields={"box": fields, "dest": fields},
        time_pattern=r"(?<day>\d\d)/(?<month>\d\d)/(?<year>\d{4}) (?<time>\d\d:\d\d)",
    )
    assert collect_sorted_rows(
        parsed_df, "line_no", "lpn", "moved_at", "to_loc", "reject_reason"
    ) == [
        (2, "L,1", "2024-09-08 00:30:00", None, None),
        (3, None, None, None, "bad_time"),
    ]


def test_load_id_filter_prunes_other_upload_partitions(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, str(tmp_path))
    inbox.hand_in(
        make_dataframe(
            spark, "export_files", [export_row(n, "dest", VALID_LINE) for n in (1, 2)]
        )
    )
    (tmp_path / "exports/kind=dest/load_id=1/unreadable.gz").write_text("not gzip")
    assert len(inbox.text().filter("load_id BETWEEN 2 AND 9").collect()) == 2
    assert (
        len(
            inbox.text_of(
                make_dataframe(spark, "load_id bigint", [(0,), (2,)])
            ).collect()
        )
        == 2
    )
    monkeypatch.setattr("floorstats.sources.inbox.LISTED_UPLOADS", 1)
    assert (
        len(
            inbox.text_of(
                make_dataframe(spark, "load_id bigint", [(2,), (9,)])
            ).collect()
        )
        == 2
    )


def test_empty_inbox_returns_no_rows(spark, tmp_path):
    assert parse_exports(Inbox(spark, str(tmp_path)).text()).isEmpty()
