from pyspark.sql.functions import coalesce, col, lit, lower

from foldwise.functions.text import lowercase


def test_lowercase_matches_builtin_lower_without_calling_it(spark, capsys):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]
    texts = [None, "", "IT IS", "İİı", "ΟΔΟΣ ΣΑΣ IΣ", " ".join(characters)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    lowercased_df = df.select(lowercase(col("text")))
    lowercased_df.explain()
    assert " [lower(" not in capsys.readouterr().out
    assert (
        lowercased_df.collect() == df.select(lower(coalesce("text", lit("")))).collect()
    )
