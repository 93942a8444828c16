"""Request body decoding: exact number text, dropped nulls and nested values, forms."""

from routebook.functions.body import decode_body


def entries(decoded):
    return {e["key"]: e["value"] for e in decoded["fields"]}


def test_json_numbers_keep_their_written_text():
    d = decode_body("application/json", '{"amount": 1175823.10, "qty": 1e5, "id": 007, "n": -3}', "payment")
    # 007 is not valid JSON, so the whole body is rejected
    assert d["valid"] is False
    d = decode_body("application/json", '{"amount": 1175823.10, "qty": 1e5, "n": -3}', "payment")
    assert d["valid"]
    assert entries(d) == {"amount": "1175823.10", "qty": "1e5", "n": "-3"}
    assert sorted(d["numbers"]) == ["amount", "n", "qty"]


def test_json_strings_booleans_nulls_and_nested():
    body = '{"a": "x y", "b": true, "c": false, "d": null, "e": {"k": 1}, "f": [1], "g": "12abc"}'
    d = decode_body("application/json", body, "payment")
    assert entries(d) == {"a": "x y", "b": "true", "c": "false", "g": "12abc"}
    assert d["numbers"] == []


def test_items_only_for_document_kinds():
    body = '{"visit_id": 5, "items": [{"product_id": 7, "qty": "1.5"}, 3, {"product_id": 8}]}'
    d = decode_body("application/json", body, "order_create")
    assert [dict((e["key"], e["value"]) for e in item) for item in d["items"]] == [
        {"product_id": "7", "qty": "1.5"}, {}, {"product_id": "8"}]
    assert d["item_numbers"] == [["product_id"], [], ["product_id"]]
    assert decode_body("application/json", body, "payment")["items"] == []


def test_repeated_json_key_keeps_the_last_value():
    d = decode_body("application/json", '{"a": 1, "a": "two"}', "payment")
    assert entries(d) == {"a": "two"}
    assert d["numbers"] == []


def test_invalid_json_bodies():
    for body in ["", '{"invoice_id": 1, "amount": 7', "[1, 2]", '"text"', '{"a": NaN}']:
        assert decode_body("application/json", body, "payment")["valid"] is False


def test_form_bodies():
    d = decode_body("application/x-www-form-urlencoded", "a=1&b=x+y%2Fz&c=&a=2", "visit_checkin")
    assert d["valid"] and entries(d) == {"a": "2", "b": "x y/z", "c": ""}
    for body in ["", "a=1&mock_loc", "=1", "&&"]:
        assert decode_body("application/x-www-form-urlencoded", body, "visit_checkin")["valid"] is False
