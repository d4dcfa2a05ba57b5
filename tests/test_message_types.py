"""Fields of the wrong JSON type; the messages are made up for the test."""

from storepulse.functions.parsing import body_defect, parse_sale_body


def test_only_the_wrongly_typed_field_is_null(spark):
    cases = {
        '{"OrderID":123,"StoreID":"s","Quantity":2}': (None, "s", 2, None),
        '{"OrderID":"a","SalesAmount":"NaN","Quantity":"2"}': ("a", None, None, None),
        '{"OrderID":"a","OrderID":"b","SalesAmount":5}': ("b", None, None, 5.0),
        ' {"OrderID":null,"SalesAmount":5.25,"Quantity":2.5,"orderId":"x"} ': (None, None, None, 5.25),
        '{"OrderID":{"x":1},"SalesAmount":1e3,"Quantity":99999999999}': (None, None, None, 1000.0),
        "{bad": (None,) * 4, "": (None,) * 4, "[1]": (None,) * 4,
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    rows = frame.select("i", parse_sale_body("t").alias("s"), body_defect("t").alias("d")).orderBy("i").collect()
    assert [(r.s.OrderID, r.s.StoreID, r.s.Quantity, r.s.SalesAmount) for r in rows] == list(cases.values())
    assert [r.d for r in rows] == [None] * 5 + ["invalid_json", "empty", "invalid_json"]


def test_more_than_one_object_is_no_sale(spark):
    sale = '{"OrderID":"a"}'
    bad = [f"{sale} x", f"{sale}{sale}", f"{sale}}}", f"{sale} x}}", f"{sale},{sale}", f"{sale}],[{{}}", f'{sale},"w":{{}}', f"{sale}}}{{}}"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([sale, f"\t{sale}\n", *bad])], "i int, t string")
    rows = frame.select("i", parse_sale_body("t").alias("s"), body_defect("t").alias("d")).orderBy("i").collect()
    assert [(r.s.OrderID, r.d) for r in rows] == [("a", None)] * 2 + [(None, "invalid_json")] * len(bad)
