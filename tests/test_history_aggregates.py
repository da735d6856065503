from pyspark.sql.functions import col

from foldwise.operators.history import Expanding, add_history
from foldwise.operators.ordering import Ordered


def test_mean_and_stddev_share_six_window_aggregates(spark, capsys):
    df = spark.range(60).toDF("seq").withColumn("side", col("seq") % 2)
    features = [
        Expanding(name, "seq", by="side", statistic=name) for name in ("mean", "std")
    ]
    add_history(Ordered(df, 60), features).explain()
    window_node = next(
        line for line in capsys.readouterr().out.splitlines() if "Window [" in line
    )
    assert window_node.count("windowspecdefinition") == 6
