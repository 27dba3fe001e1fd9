"""What customers may buy next, and groups of customers who buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.analytics import _customer, baskets
from tillroll.session import written


def product_companions(sales: DataFrame, k: int = 20) -> DataFrame:
    """`product_code, companion, shared`: the `k` products that share the most baskets with each product.

    Pairs are summed before they are shuffled, and each task keeps the first
    `k` of a product before the final choice, so no product's partners meet in
    one place. Ties go to the smaller code.
    """
    items = baskets(sales).where(F.size("items") > 1)
    pairs = items.select("items", F.explode("items").alias("product_code")).select("product_code", F.explode("items").alias("companion"))
    shared = pairs.where("product_code <> companion").groupBy("product_code", "companion").agg(F.count(F.lit(1)).alias("shared"))
    nearest = Window.partitionBy("product_code").orderBy(F.desc("shared"), "companion")
    return shared.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k).drop("_rank")


def recommend_products(sales: DataFrame, top: int = 10, companions: int = 20) -> DataFrame:
    """`customer_id, rank, product_code, score`: up to `top` products that each identified customer never bought.

    A candidate is among the nearest `companions` of a product that the customer
    did buy; its score adds up the baskets it shares with all such products.
    Ties go to the smaller code.
    """
    bought = sales.select(_customer().alias("customer_id"), "product_code").where("customer_id is not null and product_code is not null").distinct()
    candidates = bought.join(product_companions(sales, companions), "product_code").select("customer_id", F.col("companion").alias("product_code"), "shared")
    # What was bought is stacked with the candidates, so one grouping both adds up the scores and finds what to leave out.
    stacked = candidates.unionByName(bought.withColumn("shared", F.lit(None).cast("bigint")))
    scored = stacked.groupBy("customer_id", "product_code").agg(F.sum("shared").alias("score"), F.count_if(F.col("shared").isNull()).alias("_bought"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_code")
    ranked = scored.where("_bought = 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "product_code", "score")


def customer_clusters(rfm: DataFrame, k: int = 4, starts: int = 5) -> DataFrame:
    """The rows of `rfm` with `cluster` and `distance`, in groups of similar recency, frequency and spending.

    Each of the three counts by its logarithm (of one more; negative spending as
    none), scaled to mean 0 and deviation 1; one that is the same for all counts
    as 0. The best of several starts is taken, each with centres that lie far
    apart. `distance` is that to the mean of the customer's cluster. There are
    fewer than `k` clusters only if there are fewer different customers.
    """
    logs = {"_r": F.col("recency_days"), "_f": F.col("frequency"), "_m": F.greatest(F.col("monetary"), F.lit(0))}
    points = rfm.select("*", *(F.log1p(value.cast("double")).alias(name) for name, value in logs.items()))
    # In one order and written once, so that each run draws the same starts.
    points = written(points.orderBy("customer_id"), "customers")
    stats = points.agg(*(f(name).alias(f"{name}{i}") for name in logs for i, f in enumerate((F.avg, F.stddev_pop)))).first()
    scaled = [(F.col(name) - stats[f"{name}0"]) / stats[f"{name}1"] if stats[f"{name}1"] else F.lit(0.0) for name in logs]
    points = points.select(*rfm.columns, F.array(*scaled).alias("_point"))
    if stats["_r0"] is None:
        return points.select(*rfm.columns, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))

    vectors = points.withColumn("_vector", array_to_vector("_point"))
    models = [KMeans(k=k, seed=seed, maxIter=300, tol=1e-6, featuresCol="_vector", predictionCol="cluster").fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda m: (m.summary.trainingCost, m.summary.k))
    found = written(best.transform(vectors).drop("_vector"), "clustered")
    means = found.groupBy("cluster").agg(F.array(*(F.avg(F.col("_point")[i]) for i in range(len(logs)))).alias("_mean"))
    squares = F.zip_with("_point", "_mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return found.join(F.broadcast(means), "cluster").select(*rfm.columns, "cluster", distance.alias("distance"))
