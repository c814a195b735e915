"""CSV loading by position with fixed schemas, and the sources' declared limits."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dealscope.sources.tables import read_csv_dir, read_csv_table


def test_csv_with_crlf_upper_header_quotes_and_json(spark, scratch):
    path = os.path.join(scratch, "deal_fields.csv")
    # A made-up field catalogue: CRLF line ends, an upper-case header, doubled quotes, no final newline.
    text = ('ID,FIELD_KEY,NAME,FIELD_VALUE_OPTIONS\r\n'
            '71,step,Step,"[{""id"": ""1"", ""label"": ""Fresh, unread""}]"\r\n'
            '72,opened,"",\r\n'
            '73,keeper,Keeper,')
    with open(path, "w", newline="") as f:
        f.write(text)
    rows = {r.id: r for r in read_csv_table(spark, path, "deal_fields").collect()}
    assert rows[71].field_value_options == '[{"id": "1", "label": "Fresh, unread"}]'
    assert rows[72].name == "" and rows[72].field_value_options is None
    assert rows[73].field_key == "keeper"


def test_control_characters_are_kept(spark, scratch):
    path = os.path.join(scratch, "stages.csv")
    with open(path, "w") as f:
        f.write('stage_id,stage_name\n1,"\x00"\n2,\x00\n3,""\n4,\n5,null\n6,"a\x00""b"\n')
    rows = {r.stage_id: r.stage_name for r in read_csv_table(spark, path, "stages").collect()}
    assert rows == {1: "\x00", 2: "\x00", 3: "", 4: None, 5: "null", 6: 'a\x00"b'}


def test_bad_csv_row_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "stages.csv")
    with open(path, "w") as f:
        f.write("stage_id,stage_name\n1,Lead\nnot-a-number,Broken\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_table(spark, path, "stages").collect()


def test_missing_csv_gives_empty_table(spark, scratch):
    tables = read_csv_dir(spark, scratch)
    assert set(tables) == {"activity_types", "activity", "deal_changes", "deal_fields", "stages", "users"}
    assert tables["activity"].count() == 0
