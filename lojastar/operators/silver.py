"""Silver layer: clean, deduplicate and validate the landed feeds.

Each entity goes through the same three steps:

1. ``clean_*`` types and normalises the landed columns with built-in
   expressions (bad values become null);
2. :func:`keep_latest_per_key` keeps one row per key;
3. a validity rule splits the survivors into silver and quarantine. The rule
   is wrapped in ``coalesce(rule, false)`` so a row whose rule evaluates to
   null is quarantined instead of falling out of both tables.

Sales are also probed against the valid parents and labelled with the first
rule they break. The labelled frames keep ``source_file`` and ``landed_at`` of
the surviving row, so later checks can trace a row back to its delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.functions import cleaning as C
from lojastar.operators.dedup import keep_latest_per_key

# Store regions accepted in silver, spelt exactly.
REGIONS = ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul")
# Payment methods accepted by the strict sales rules, spelt exactly.
PAYMENT_METHODS = ("Pix", "Cartão de Crédito", "Cartão de Débito", "Dinheiro", "Boleto")

CUSTOMER_COLUMNS = ("customer_id", "name", "email", "city", "state", "created_at")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "brand", "cost", "price", "created_at")
STORE_COLUMNS = ("store_id", "store_name", "city", "state", "region")
SALE_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "unit_price",
    "discount",
    "payment_method",
    "sale_timestamp",
)
AUDIT_COLUMNS = ("source_file", "landed_at")


def _always(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


# --- customers -------------------------------------------------------------


def clean_customers(feed: DataFrame) -> DataFrame:
    return feed.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        C.strip_spaces(F.col("name")).alias("name"),
        C.lower_trimmed(F.col("email")).alias("email"),
        C.strip_spaces(F.col("city")).alias("city"),
        C.upper_trimmed(F.col("state")).alias("state"),
        C.date_from_text(F.col("created_at")).alias("created_at"),
        *AUDIT_COLUMNS,
    )


def customer_rule() -> Column:
    """Id, name and email present and a two-letter state; empty names pass."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("email").isNotNull()
        & C.two_letter_code(F.col("state"))
    )


def silver_customers(feed: DataFrame) -> DataFrame:
    """Surviving customers with a ``valid`` flag and their audit columns."""
    survivors = keep_latest_per_key(clean_customers(feed), "customer_id", CUSTOMER_COLUMNS[1:])
    return survivors.withColumn("valid", _always(customer_rule()))


# --- products --------------------------------------------------------------


def clean_products(feed: DataFrame) -> DataFrame:
    return feed.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        C.strip_spaces(F.col("product_name")).alias("product_name"),
        C.strip_spaces(F.col("category")).alias("category"),
        C.strip_spaces(F.col("brand")).alias("brand"),
        C.money(F.col("cost")).alias("cost"),
        C.money(F.col("price")).alias("price"),
        C.date_from_text(F.col("created_at")).alias("created_at"),
        *AUDIT_COLUMNS,
    )


def product_rule() -> Column:
    """All descriptive fields present, a non-empty name, cost > 0 and price > cost."""
    present = [F.col(c).isNotNull() for c in ("product_id", "product_name", "category", "brand", "cost", "price")]
    rule = present[0]
    for p in present[1:]:
        rule = rule & p
    return rule & (F.length("product_name") > 0) & (F.col("cost") > 0) & (F.col("price") > F.col("cost"))


def silver_products(feed: DataFrame) -> DataFrame:
    survivors = keep_latest_per_key(clean_products(feed), "product_id", PRODUCT_COLUMNS[1:])
    return survivors.withColumn("valid", _always(product_rule()))


# --- stores ----------------------------------------------------------------


def clean_stores(feed: DataFrame) -> DataFrame:
    return feed.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        C.strip_spaces(F.col("store_name")).alias("store_name"),
        C.strip_spaces(F.col("city")).alias("city"),
        C.upper_trimmed(F.col("state")).alias("state"),
        C.strip_spaces(F.col("region")).alias("region"),
        *AUDIT_COLUMNS,
    )


def store_rule(regions: Sequence[str] = REGIONS) -> Column:
    return (
        F.col("store_id").isNotNull()
        & C.not_blank(F.col("store_name"))
        & C.not_blank(F.col("city"))
        & C.two_letter_code(F.col("state"))
        & F.col("region").isin(list(regions))
    )


def silver_stores(feed: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    survivors = keep_latest_per_key(clean_stores(feed), "store_id", STORE_COLUMNS[1:])
    return survivors.withColumn("valid", _always(store_rule(regions)))


# --- sales -----------------------------------------------------------------


def clean_sales(feed: DataFrame) -> DataFrame:
    return feed.select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("quantity").cast("int").alias("quantity"),
        C.money(F.col("unit_price")).alias("unit_price"),
        C.money(F.col("discount")).alias("discount"),
        C.strip_spaces(F.col("payment_method")).alias("payment_method"),
        C.local_timestamp(F.col("sale_timestamp")).alias("sale_timestamp"),
        *AUDIT_COLUMNS,
    )


def dedup_sales(clean: DataFrame) -> DataFrame:
    return keep_latest_per_key(clean, "sale_id", SALE_COLUMNS[1:])


# more tasks than any shuffle of parents has, so that coalesce() keeps their number
MANY_TASKS = 100_000

# attributes that reports show beside a sale, as (name in the report, parent column)
CUSTOMER_ATTRIBUTES = (("customer_name", "name"), ("city", "city"), ("state", "state"))
PRODUCT_ATTRIBUTES = (("product_name", "product_name"), ("category", "category"), ("brand", "brand"))
STORE_ATTRIBUTES = (("store_name", "store_name"), ("region", "region"))
PARENT_ATTRIBUTES = tuple(shown for shown, _ in (*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES))


def probe_parents(
    sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, attributes: bool = False
) -> DataFrame:
    """Left-join each foreign key to the keys of its valid parents.

    Adds ``_known_customer``, ``_known_product`` and ``_known_store``; a null
    marks a parent that is not known. ``_product_cost`` carries the known
    product's current cost and, with ``attributes``, :data:`PARENT_ATTRIBUTES`
    ride along, so a report needs no second join. Parent keys are unique after
    dedup, so the row count is kept. Spark picks the join strategy from runtime sizes:
    small parents are broadcast by adaptive execution, large ones are
    sort-merge joined with skewed keys (the walk-in customer, the online
    store) split across tasks.
    """

    def known(parent: DataFrame, key: str, alias: str, *extra) -> DataFrame:
        # A parent that was just deduplicated is dealt by its key already, and adaptive execution splits a hot key's
        # sales only if both sides are shuffled for the join. After coalesce() Spark shuffles the parent again.
        return parent.filter("valid").select(F.col(key).alias(alias), *extra).coalesce(MANY_TASKS)

    def shown(columns) -> list[Column]:
        return [F.col(column).alias(name) for name, column in columns] if attributes else []

    # the product's current cost rides along, so pricing the fact needs no second join
    cost = (F.col("cost") if "cost" in products.columns else F.lit(None)).cast("decimal(10,2)").alias("_product_cost")
    out = sales.join(
        known(customers, "customer_id", "_known_customer", *shown(CUSTOMER_ATTRIBUTES)),
        F.col("customer_id") == F.col("_known_customer"),
        "left",
    )
    out = out.join(
        known(products, "product_id", "_known_product", cost, *shown(PRODUCT_ATTRIBUTES)),
        F.col("product_id") == F.col("_known_product"),
        "left",
    )
    out = out.join(
        known(stores, "store_id", "_known_store", *shown(STORE_ATTRIBUTES)),
        F.col("store_id") == F.col("_known_store"),
        "left",
    )
    return out


def sale_rules() -> list[tuple[str, Column]]:
    """The eleven sales rules in priority order, as (code, fires-when)."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    return [
        ("INVALID_SALE_ID", F.col("sale_id").isNull()),
        ("INVALID_CUSTOMER_ID", F.col("customer_id").isNull()),
        ("CUSTOMER_NOT_FOUND", F.col("_known_customer").isNull()),
        ("INVALID_PRODUCT_ID", F.col("product_id").isNull()),
        ("PRODUCT_NOT_FOUND", F.col("_known_product").isNull()),
        ("INVALID_STORE_ID", F.col("store_id").isNull()),
        ("STORE_NOT_FOUND", F.col("_known_store").isNull()),
        ("INVALID_QUANTITY", q.isNull() | (q <= 0)),
        ("INVALID_UNIT_PRICE", p.isNull() | (p <= 0)),
        ("INVALID_DISCOUNT", d.isNull() | (d < 0)),
        ("INVALID_TIMESTAMP", F.col("sale_timestamp").isNull()),
    ]


def strict_sale_rules(payment_methods: Sequence[str] = PAYMENT_METHODS) -> list[tuple[str, Column]]:
    """The two extra strict rules, checked after the eleven."""
    gross = F.col("quantity") * F.col("unit_price")
    method = F.col("payment_method")
    return [
        ("DISCOUNT_EXCEEDS_GROSS", F.col("discount") > gross),
        ("INVALID_PAYMENT_METHOD", method.isNull() | ~method.isin(list(payment_methods))),
    ]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Code of the first rule that fires, else null, as one CASE expression."""
    expr = None
    for code, fires in rules:
        cond = F.coalesce(fires, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def label_sales(
    feed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    strict: bool = False,
    payment_methods: Sequence[str] = PAYMENT_METHODS,
    attributes: bool = False,
) -> DataFrame:
    """Surviving sales with ``validation_error`` (null when valid).

    ``customers``, ``products`` and ``stores`` are the labelled silver parents
    (with their ``valid`` flag). With ``strict`` the discount cap and the
    payment method list are checked after the eleven base rules.
    """
    survivors = dedup_sales(clean_sales(feed))
    return label_survivors(survivors, customers, products, stores, strict, payment_methods, attributes)


def label_survivors(
    survivors: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    strict: bool = False,
    payment_methods: Sequence[str] = PAYMENT_METHODS,
    attributes: bool = False,
) -> DataFrame:
    """Label already cleaned and deduplicated sales with their first failing rule.

    The result also carries ``_product_cost``, the cost of a known product,
    for pricing the fact, and with ``attributes`` also :data:`PARENT_ATTRIBUTES`.
    """
    probed = probe_parents(survivors, customers, products, stores, attributes)
    rules = sale_rules() + (strict_sale_rules(payment_methods) if strict else [])
    return probed.select(
        *SALE_COLUMNS, first_failure(rules).alias("validation_error"), *AUDIT_COLUMNS, "_product_cost",
        *(PARENT_ATTRIBUTES if attributes else ()),
    )


class Silver:
    """The four labelled silver entities of one set of feeds.

    The parents are built once per object and handed to the sales labeller,
    so every report built from one ``Silver`` shares the same parent frames.
    """

    def __init__(self, feeds, regions: Sequence[str] = REGIONS):
        self.feeds = feeds
        self.customers = silver_customers(feeds.customers)
        self.products = silver_products(feeds.products)
        self.stores = silver_stores(feeds.stores, regions)
        self._sales: dict[bool, DataFrame] = {}

    def sales(self, strict: bool = False) -> DataFrame:
        """Labelled sales; the same frame is returned on every call, so a report
        that uses both the labels and the fact shares one plan subtree."""
        if strict not in self._sales:
            self._sales[strict] = label_sales(
                self.feeds.sales, self.customers, self.products, self.stores, strict=strict, attributes=True
            )
        return self._sales[strict]

    def valid_sales(self) -> DataFrame:
        return self.sales().filter(F.col("validation_error").isNull())


def public_columns(df: DataFrame, columns: Sequence[str], *extra: str) -> DataFrame:
    """Project a labelled frame onto its published columns."""
    return df.select(*columns, *extra)
