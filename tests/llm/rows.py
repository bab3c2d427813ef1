"""Odd documents for every operator: null and repeated rows, empty and very long texts, clashing column names."""

ODD = [(1, "Ab cd ef"), (2, "aB  cd\tef"), (2, "aB  cd\tef"), (3, None), (4, ""), (5, " \n"), (None, "ab cd ef"), (None, None),
       (6, "long " * 60_000), (7, "x" * 200_000), (8, "AB CD EF"), (9, "É é"), (10, "é é")]


def odd(spark, *clashes):
    """The odd documents with more columns that are named like those the operators use inside."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    return docs.selectExpr("*", *[f"'clash' AS `{c}`" for c in clashes])


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
