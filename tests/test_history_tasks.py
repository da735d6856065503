from pyspark.sql.functions import col, lit, spark_partition_id

from foldwise.operators import history
from foldwise.operators.history import Expanding, Lag, add_history
from foldwise.operators.ordering import Ordered
from tests.compare import to_pandas


def test_history_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    ordered = Ordered(
        spark.range(4000).select(col("id").alias("seq"), "id", lit(1)), 4000
    )
    ordered = ordered.transform(lambda df: df.toDF("seq", "value", "group"))
    features = [Lag("last", "value", rows=1), Expanding("average", "value", by="group")]
    result_df = add_history(ordered, features, block_rows=10).withColumn(
        "task", spark_partition_id()
    )
    pdf = to_pandas(result_df).query("seq > 0")
    assert len(pdf) == 3999 and pdf.task.value_counts().max() <= 250
    assert (pdf["last"] == pdf.seq - 1).all() and (
        pdf.average == (pdf.seq - 1) / 2
    ).all()
