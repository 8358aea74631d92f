"""Malformed input that a lenient parser would let through; all rows are made up for the test."""

import pytest

from tradeyard.functions import cleaning
from tradeyard.operators.nested import parse_documents
from tradeyard.operators.paging import decode_pages

GOOD = '{"response":{"header":{},"body":{"items":{"item":[{"aptNm":"a"},{"aptNm":"b"}]},"totalCount":"2"}}}'
ONE = '{"response":{"body":{"items":{"item":{"aptNm":"a"}},"totalCount":"1"}}}'
NONE = ' {"response":{"body":{"items":null,"totalCount":"0"}}}\n'
XML = "<response><header><resultCode>000</resultCode></header><body><items/><totalCount>0</totalCount></body></response>"


@pytest.mark.parametrize("text, shape", [
    (GOOD, "many"), (ONE, "one"), (NONE, "none"), (GOOD[:-3], "corrupt"), ("", "corrupt"), (GOOD.replace('"', "'"), "corrupt"),
    (GOOD + GOOD, "corrupt"), (GOOD + " tail", "corrupt"), (None, "corrupt"),
    # valid JSON without the usual envelope has no records
    ("null", "none"), ("[]", "none"), ("{}", "none"), ("7", "none"), (NONE.replace("null", '""'), "none"),
    (GOOD.replace('"header":{}', '"header":{},"header":{}'), "many"),  # a repeated key
    # what only looks complete once it stands inside something else
    (GOOD + ',"z":1', "corrupt"), (GOOD + "," + GOOD, "corrupt"), ('{}],"z":[{}', "corrupt"), ('{},"z":{}', "corrupt"), ('1,"doc":1', "corrupt"),
    ('{"response":NaN}', "corrupt"), ("NaN", "corrupt"),
])
def test_a_document_is_one_json_value(spark, text, shape):
    found = parse_documents(spark.createDataFrame([(text,)], "doc string")).first()
    assert found["shape"] == shape and found["corrupt"] is (shape == "corrupt")
    assert found["item_count"] == {"many": 2, "one": 1, "none": 0, "corrupt": None}[shape]
    assert found["total_count"] == {GOOD: 2, ONE: 1, NONE: 0}.get(text, found["total_count"])


@pytest.mark.parametrize("text, well_formed, valid", [
    (XML, True, True), (XML + "\n<!-- end -->\n", True, True), ('<?xml version="1.0" encoding="UTF-8"?>\n' + XML, True, True),
    (XML + "<?note x?>", True, True), (XML.replace("<body>", "<!-- </response> --><body>"), True, True),
    (XML + "junk", False, False), ("junk" + XML, False, False), (XML + XML, False, False), (XML[:-4], False, False),
    ("", False, False), (" ", False, False), ("text", False, False), (None, False, False),
    ("<err/>", True, False), ("<err/>junk", False, False), ("<err/><err/>", False, False), (XML + "<err/>", False, False),
    ("<!DOCTYPE html><html><body>error</body></html>", True, False), ("<a>" + XML + "</a>", True, False),
    (' <?xml version="1.0"?>' + XML, False, False), ("<response/>", True, False), ("<response><body/></response>", True, True),
])
def test_a_response_is_one_xml_root(spark, text, well_formed, valid):
    found = decode_pages(spark.createDataFrame([(200, text)], "http_status int, body string")).first()
    assert (found["well_formed"], found["valid"]) == (well_formed, valid)


def test_numbers_are_whole_values(spark):
    rows = spark.createDataFrame([("82,500\n", "84.97\n", "\x0112"), ("82,500", "84.97", " 12\t")], "a string, d string, i string")
    found = rows.select(cleaning.parse_amount("a"), cleaning.parse_decimal("d"), cleaning.parse_int("i")).collect()
    assert [tuple(row) for row in found] == [(None, None, None), (82500, 84.97, 12)]
