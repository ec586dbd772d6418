"""Readers, parsers and file listings on small files and rows written by the tests."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from tunelake.sources.csv_files import read_csv_with_header, write_csv
from tunelake.sources.features import conform_to_family, family_columns, family_schema, read_feature_files
from tunelake.sources.match_logs import ACCEPTED_LAYOUT, MISMATCH_LAYOUT, parse_match_lines, unresolved_song_ids

# Made-up match-log lines for the test, in the log's layout.
MISMATCH_LINES = [
    "ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> Björk  -  Jóga  !=  Bjork  -  Joga",
    "ERROR: <SOBBBBBBBBBBBBBBBB TRBBBBBBBBBBBBBBBB> A - Ha  -  Take - On Me  !=  A-ha  -  Take On Me ",
    "ERROR: <SOCCCCCCCCCCCCCCCC TRCCCCCCCCCCCCCCCC> X  -  Y  !=  Z  -  W  !=  V  -  U",
    "ERROR: <SODDDDDDDDDDDDDDDD TRDDDDDDDDDDDDDDDD> no separator here",
    "error: <SOEEEEEEEEEEEEEEEE TREEEEEEEEEEEEEEEE> lower case  -  a  !=  b  -  c",
    "# a comment",
    "",
    "ERROR: <SOBBBBBBBBBBBBBBBB TRBBBBBBBBBBBBBBBB> A - Ha  -  Take - On Me  !=  A-ha  -  Take On Me ",
]
ACCEPTED_LINES = [
    "12c12",
    "< ERROR: <SOBBBBBBBBBBBBBBBB TRZZZZZZZZZZZZZZZZ> A - Ha  -  Take - On Me  !=  A-ha  -  Take On Me",
    "---",
    "> ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> Björk  -  Jóga  !=  Bjork  -  Joga",
    "< ERROR: <SOFFFFFFFFFFFFFFFF TRFFFFFFFFFFFFFFFF> Never  -  Flagged  !=  Never  -  Flagged",
]


def _log(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")


def test_parse_mismatches_edge_cases(spark):
    rows = {r.line_no: r for r in parse_match_lines(_log(spark, MISMATCH_LINES), MISMATCH_LAYOUT).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 8]
    assert (rows[1].song_artist, rows[1].song_title, rows[1].track_artist) == ("Björk", "Jóga", "Bjork")
    assert rows[2].song_artist == "A - Ha" and rows[2].song_title == "Take - On Me"
    assert rows[2].track_title == "Take On Me "
    assert rows[3].song_id == "SOCCCCCCCCCCCCCCCC" and rows[3].song_artist is None and rows[3].track_title is None
    assert rows[4].track_id == "TRDDDDDDDDDDDDDDDD" and rows[4].song_title is None


def test_accepted_lines_and_unresolved_songs(spark):
    accepted = parse_match_lines(_log(spark, ACCEPTED_LINES), ACCEPTED_LAYOUT).collect()
    assert [r.song_id for r in accepted] == ["SOBBBBBBBBBBBBBBBB", "SOFFFFFFFFFFFFFFFF"]
    assert accepted[0].track_id == "TRZZZZZZZZZZZZZZZZ"
    unresolved = {r.song_id for r in unresolved_song_ids(_log(spark, MISMATCH_LINES), _log(spark, ACCEPTED_LINES)).collect()}
    # accepted under another track still counts as accepted; never-flagged acceptances change nothing
    assert unresolved == {"SOAAAAAAAAAAAAAAAA", "SOCCCCCCCCCCCCCCCC", "SODDDDDDDDDDDDDDDD"}


def test_csv_round_trip_keeps_blanks_and_commas(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    df = spark.createDataFrame([("TR1", 1.5, "Soundtrack "), ("TR2", None, "Folk, Rock")], "TRACK_ID string, x double, GENRE_LABEL string")
    write_csv(df, out)
    write_csv(df, out)  # a rerun replaces the folder
    back = read_csv_with_header(spark, out, "TRACK_ID string, x double, GENRE_LABEL string")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv_with_header(spark, out)
    assert dict(inferred.dtypes)["x"] == "double"


def _attributes(spark, rows):
    return spark.createDataFrame(rows, "family string, position int, attr_name string, attr_type string")


def test_family_schema_all_type_names(spark):
    attrs = _attributes(spark, [
        ("f", 1, "a", "real"), ("f", 2, "b", "NUMERIC "), ("f", 3, "c", " STRING"), ("f", 4, "id", "string"),
    ])
    schema = family_schema(attrs, "f")
    assert [(x.name, x.dataType.typeName()) for x in schema.fields] == [
        ("a", "double"), ("b", "double"), ("c", "string"), ("id", "string"),
    ]
    generic = family_schema(attrs, "f", generic_names=True)
    assert generic.fieldNames() == ["feature_0000", "feature_0001", "feature_0002", "track_id"]


def test_unknown_attribute_type_fails(spark):
    attrs = _attributes(spark, [("f", 1, "a", "real"), ("f", 2, "b", "integer")])
    with pytest.raises(Exception, match="unknown attribute type"):
        family_columns(attrs).collect()


def test_feature_files_read_under_declared_schema(spark):
    attrs = _attributes(spark, [("f", 1, "x", "real"), ("f", 2, "y", "NUMERIC"), ("f", 3, "MSD_TRACKID", "string")])
    folder = tempfile.mkdtemp(prefix="features-")
    with gzip.open(os.path.join(folder, "part-0.csv.gz"), "wt") as f:
        f.write("0.5,12,'TRAAAAAAAAAAAAAAAA'\n1.25,,'TRBBBBBBBBBBBBBBBB'\n")
    df = read_feature_files(spark, folder, attrs, "f")
    assert df.columns == ["x", "y", "MSD_TRACKID"]
    assert sorted(df.collect())[1].y is None
    with pytest.raises(ValueError):
        conform_to_family(df.select("y", "x", "MSD_TRACKID"), attrs, "f")


def test_strict_parse_fails_on_malformed_line(spark):
    good = parse_match_lines(_log(spark, MISMATCH_LINES[:2]), MISMATCH_LAYOUT, strict=True).count()
    assert good == 2
    with pytest.raises(Exception, match="malformed match line"):
        parse_match_lines(_log(spark, MISMATCH_LINES), MISMATCH_LAYOUT, strict=True).collect()
