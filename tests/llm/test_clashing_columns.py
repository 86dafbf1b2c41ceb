"""Columns that happen to have the names an operator works with."""

from storeledger.llm import personal_data


def test_columns_named_like_the_spans_stay_as_they_are(spark):
    # The address is made up for the test.
    df = spark.createDataFrame([(1, "write to ann@example.org now", "kept", 7)], "doc_id long, text string, base string, Terms int")
    cleaned = personal_data.without_personal_data(df)
    assert cleaned.columns == df.columns
    assert [tuple(r) for r in cleaned.collect()] == [(1, "write to [email] now", "kept", 7)]
