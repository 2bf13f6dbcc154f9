"""Validation of messages; the payloads are made up for the tests."""

from adcohort.operators import decode

from fixtures import ENVELOPE, as_rows, message


def run(spark, rows):
    return decode.decode_messages(spark.createDataFrame(rows, ENVELOPE))


def test_rejects_with_first_failing_reason(spark):
    good = {"os": 1, "appid": "7", "oaid": "o1"}
    rows = [
        message(1, "launch", "2024-03-01 00:00", '{"os":1,"appid":"7","oaid":"o1"'),
        message(2, "launch", "2024-03-01 00:00", "[1, 2]"),
        message(3, "launch", "2024-03-01 00:00", "null"),
        message(4, "launch", "2024-03-01 00:00", ""),
        message(5, "launch", "2024-03-01 00:00", None),
        message(6, "launch", "2024-03-01 00:00", "{'os':1,'appid':'7','oaid':'o1'}"),
        message(7, "launch", "2024-03-01 00:00", {**good, "os": 3}),
        message(8, "launch", "2024-03-01 00:00", {"appid": "7", "oaid": "o1"}),
        message(9, "launch", "2024-03-01 00:00", {**good, "appid": ""}),
        message(10, "launch", "2024-03-01 00:00", {"os": 2, "appid": "7", "oaid": "o1"}),
        message(11, "pay", "2024-03-01 00:00", {**good, "amount": "1,000.00"}),
        message(12, "pay", "2024-03-01 00:00", {**good, "amount": "N/A"}),
        message(13, "pay", "2024-03-01 00:00", good),
        message(14, "launch", "2024-03-01 00:00", b"\xff\xfe{}"),
        message(15, "launch", "2024-03-01 00:00", '{"os":1,"appid":"7","oaid":"o1"} junk'),
        message(16, "launch", "2024-03-01 00:00", '{"os":1,"appid":"7","oaid":"o1"}{"os":1}'),
        message(17, "launch", "2024-03-01 00:00", '{"os":1,"appid":"7","oaid":"o1"}] [{"os":1}'),
        message(18, "launch", "2024-03-01 00:00", '{"os":1,"appid":"7","oaid":"o1"},{"_end":"1"}]'),
    ]
    got = dict(as_rows(run(spark, rows), ["event_seq", "reason"]))
    assert got == dict([(1, "not_json"), (2, "not_json"), (3, "not_json"), (4, "not_json"),
                   (5, "not_json"), (6, "not_json"), (7, "bad_os"), (8, "bad_os"),
                   (9, "no_app"), (10, "no_device"), (11, "bad_amount"), (12, "bad_amount"),
                   (13, "bad_amount"), (14, "not_json"),
                   (15, "not_json"), (16, "not_json"), (17, "not_json"), (18, "not_json")])


def test_os_as_number_or_text_and_amount_rounding(spark):
    rows = [
        message(1, "pay", "2024-03-01 00:00", {"os": "1", "appid": "7", "oaid": "o1", "amount": " 0.995 "}),
        message(2, "pay", "2024-03-01 00:00", {"os": 1, "appid": "7", "oaid": "o1", "amount": 6.005}),
        message(3, "launch", "2024-03-01 00:00", {"os": 2, "appid": "7", "uuid": "u1",
                                                  "ipAddress": "10.1.1.1", "deviceModel": "m",
                                                  "extra": "ignored"}),
        message(4, "pay", "2024-03-01 00:00", {"os": 1, "appid": "7", "oaid": "o1",
                                                "amount": "0.00499999999999"}),
    ]
    got = as_rows(run(spark, rows), ["event_seq", "reason", "os", "device_id", "amount", "ip", "model"])
    assert got == [(1, None, 1, "o1", "1.00", None, None),
                   (2, None, 1, "o1", "6.01", None, None),
                   (3, None, 2, "u1", None, "10.1.1.1", "m"),
                   (4, None, 1, "o1", "0.00", None, None)]


def test_copies_count_once(spark):
    row = message(1, "launch", "2024-03-01 00:00", {"os": 1, "appid": "7", "oaid": "o1"})
    df = spark.createDataFrame([row, row], ENVELOPE)
    assert decode.decode_events(df).count() == 1
    assert decode.dedup_replayed_messages(df).count() == 1
