"""What customers have in common: scores, shared purchases and shared identities."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.numeric import pct_half_up, total
from lojastar.operators.components import connected_components, durable

WALK_IN_CUSTOMER = 1
SCORES = 5
RANK_BLOCKS = 100


def _score(customers: DataFrame, measure: str, count: int) -> Column:
    """The score of ``measure``, higher being better: 1 plus a point for each fifth of
    the customers that is strictly worse.

    A point needs a value above the m-th smallest, m being a multiple of n/5 rounded
    up. These exact ranks come from counts per distinct value, summed up within
    value blocks that different tasks sort, so no task sees all customers.
    """
    ranks = [-(-count * s // SCORES) for s in range(1, SCORES)]
    edges = customers.approxQuantile(measure, [i / RANK_BLOCKS for i in range(1, RANK_BLOCKS)], 0.001)
    value = F.col(measure).cast("double")
    block = F.size(F.filter(F.lit(sorted(set(edges))), lambda edge: edge < value))
    values = durable(customers.groupBy(measure, block.alias("_block")).agg(F.count("*").alias("_n")))
    blocks = values.groupBy("_block").agg(F.sum("_n").alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("_block")) - F.col("_size")  # over at most RANK_BLOCKS rows
    within = F.sum("_n").over(Window.partitionBy("_block").orderBy(measure))
    ranked = values.join(F.broadcast(blocks.select("_block", earlier.alias("_earlier"))), "_block").withColumn(
        "_rank", F.col("_earlier") + within
    )
    limits = ranked.agg(*[F.min(F.when(F.col("_rank") >= rank, F.col(measure))) for rank in ranks]).first()
    return reduce(add, [(F.col(measure) > F.lit(limit)).cast("int") for limit in limits], F.lit(1))


def rfm_scores(fact: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and money of each customer with a sale up to ``as_of``
    (default: the latest sale date), each with a score from 1, worst, to 5."""
    day = F.to_date("sale_timestamp")
    sales = fact if as_of is None else fact.where(day <= F.lit(as_of).cast("date"))
    customers = durable(
        sales.groupBy("customer_id").agg(
            F.max(day).alias("_last"), F.count("sale_id").alias("frequency"), total(F.col("net_amount")).alias("monetary")
        )
    )
    count, latest = customers.agg(F.count("*"), F.max("_last")).first()
    end = F.lit(as_of or latest).cast("date")
    customers = customers.select(
        "customer_id", F.datediff(end, "_last").alias("recency_days"), "frequency", "monetary",
        (-F.datediff(end, "_last")).alias("_recent"),
    )
    measures = {"recency_score": "_recent", "frequency_score": "frequency", "monetary_score": "monetary"}
    scores = {name: _score(customers, m, count) if count else F.lit(1) for name, m in measures.items()}
    return customers.withColumns(scores).drop("_recent")


def also_bought(fact: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others with the most shared buyers, ties by smaller id.

    The walk-in customer stands for many people and is left out. Each pair of one
    buyer's products is formed once, with the smaller id first, and counted before
    the shuffle; the counts, not the pairs, are then mirrored.
    """
    bought = durable(fact.where(F.col("customer_id") != WALK_IN_CUSTOMER).select("customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    other = bought.select("customer_id", F.col("product_id").alias("other_product_id"))
    pairs = (
        bought.join(other, "customer_id")
        .where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("shared_buyers"))
    )
    sides = F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )
    both = pairs.select(F.explode(sides).alias("_pair"), "shared_buyers").select("_pair.*", "shared_buyers")
    best = Window.partitionBy("product_id").orderBy(F.col("shared_buyers").desc(), "other_product_id")
    top = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return top.join(buyers, "product_id").select(
        "product_id",
        "position",
        "other_product_id",
        "shared_buyers",
        "buyers",
        pct_half_up(F.col("shared_buyers"), F.col("buyers")).alias("share_pct"),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_id, ids)``: customers connected by shared identities.

    An e-mail address, or a name together with a city, identifies a person;
    upper and lower case are the same. Each customer is linked to the smallest id
    with the same identity only, so a common one costs no more links than rows.
    """
    email = F.when(F.contains("email", F.lit("@")), F.array(F.lower("email")))
    named = F.when((F.col("name") != "") & (F.col("city") != ""), F.array(F.lower("name"), F.lower("city")))
    marks = customers.select("customer_id", F.explode(F.array(email, named)).alias("mark")).where("mark IS NOT NULL")
    first = marks.groupBy("mark").agg(F.min("customer_id").alias("b"))
    links = marks.join(first, "mark").select(F.col("customer_id").alias("a"), "b").where("a <> b")
    members = connected_components(links)
    persons = customers.join(members, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")
    )
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("ids"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "ids")
