"""Data quality checks for the customer, orders and lineitem tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tallybridge.functions.rates import pass_rate
from tallybridge.model import declare_table
from tallybridge.operators.checks import Check, score
from tallybridge.operators.rules import ExistsIn, InDomain, NotBlank, Positive, Unique
from tallybridge.plans.quality.standard import (
    COMPLETENESS,
    INTEGRITY,
    UNIQUENESS,
    VALIDITY,
)
from tallybridge.sources.inputs import Inputs

CUSTOMER = declare_table(
    "customer",
    "c_custkey c_name c_acctbal",
    c_custkey=LongType(),
    c_acctbal=DoubleType(),
)
ORDERS = declare_table(
    "orders",
    "o_orderkey o_custkey o_orderstatus",
    o_orderkey=LongType(),
    o_custkey=LongType(),
)
LINEITEM = declare_table(
    "lineitem",
    "l_orderkey l_linenumber l_discount",
    l_orderkey=LongType(),
    l_linenumber=IntegerType(),
    l_discount=DoubleType(),
)

ORDER_CHECKS = tuple(
    Check(dimension, name, rule.table, rule)
    for dimension, name, rule in (
        (COMPLETENESS, "customer.c_name not null", NotBlank("customer", "c_name")),
        (VALIDITY, "customer.c_acctbal positive", Positive("customer", "c_acctbal")),
        (VALIDITY, "lineitem.l_discount positive", Positive("lineitem", "l_discount")),
        (
            VALIDITY,
            "orders.o_orderstatus in (F,O,P)",
            InDomain("orders", "o_orderstatus", ("F", "O", "P")),
        ),
        (
            UNIQUENESS,
            "lineitem (l_orderkey,l_linenumber) unique",
            Unique("lineitem", ("l_orderkey", "l_linenumber")),
        ),
        (
            INTEGRITY,
            "lineitem.l_orderkey exists in orders",
            ExistsIn("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
        ),
        (
            INTEGRITY,
            "orders.o_custkey exists in customer",
            ExistsIn("orders", ("o_custkey",), "customer", ("c_custkey",)),
        ),
    )
)


def order_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer, order and line item checks and return their counts and pass rates."""
    inputs = Inputs(spark, data_dir)
    tables = {table.name: inputs[table] for table in (CUSTOMER, ORDERS, LINEITEM)}
    return score(ORDER_CHECKS, tables).withColumn("pass_rate_pct", pass_rate())
