"""The cluster registry: every deployment's cluster list as one small table.

Each deployment stores a JSON array; the position of an item is the exporter
pod ordinal that polls it. Values may be JSON numbers, booleans or text, so
every value is read as its JSON text and coerced explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowlens.functions.columns import one_json_value

DEFAULT_PORT = 10000
DEFAULT_POLICY = "enterprise"
SHARDED_POLICY = "oss"
DEFAULT_POLL_INTERVAL_S = 60
DEFAULT_BATCH_SIZE = 128

# Setting names of one cluster entry.
HOST = "CACHE_HOST"
PORT = "CACHE_PORT"
ACCESS_KEY = "CACHE_ACCESS_KEY"
POLICY = "CACHE_CLUSTER_POLICY"
SSL_VERIFY = "CACHE_SSL_VERIFY"
CLUSTER_NAME = "CACHE_CLUSTER_NAME"
POLL_INTERVAL = "POLL_INTERVAL_SECONDS"
BATCH_SIZE = "SLOWLOG_BATCH_SIZE"


def _setting(name: str) -> Column:
    return F.element_at(F.col("_item"), F.lit(name))


def _present(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("_item"), F.lit(name)), F.lit(False))


def _int_setting(name: str, default: int) -> Column:
    """A JSON number without its fraction, or text in whole digits; the default when absent."""
    kind = F.expr(f"schema_of_variant(try_variant_get(_json, '$.{name}', 'variant'))")
    number = F.expr(f"try_cast(try_variant_get(_json, '$.{name}', 'double') AS INT)")
    text = F.expr(f"try_cast(trim(element_at(_item, '{name}')) AS INT)")
    return F.when(_present(name), F.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), number).otherwise(text)).otherwise(F.lit(default))


def registry_items(configs: DataFrame) -> DataFrame:
    """``deployment, ordinal, _item, _json`` with one row per array item.

    A document that is not a JSON array gives no rows; an item that is not an
    object gives a row with an empty setting map.
    """
    raw = F.from_json(one_json_value("clusters_json"), "array<string>")
    items = configs.select("deployment", F.posexplode(raw).alias("ordinal", "_raw"))
    return items.select(
        "deployment",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.coalesce(F.from_json(F.col("_raw"), "map<string,string>"), F.create_map().cast("map<string,string>")).alias(
            "_item"
        ),
        F.try_parse_json("_raw").alias("_json"),
    )


def cluster_registry(configs: DataFrame, keep_settings: bool = False) -> DataFrame:
    """One row per cluster entry, defaults applied and settings coerced.

    Whether an access key is set is kept; the key itself never is.
    """
    items = registry_items(configs)
    host = F.coalesce(_setting(HOST), F.lit(""))
    port = _int_setting(PORT, DEFAULT_PORT)
    policy = F.when(_present(POLICY), _setting(POLICY)).otherwise(F.lit(DEFAULT_POLICY))
    ssl = F.when(_present(SSL_VERIFY), F.coalesce(F.lower(_setting(SSL_VERIFY)) != "false", F.lit(True))).otherwise(
        F.lit(True)
    )
    name = F.when(_present(CLUSTER_NAME), _setting(CLUSTER_NAME)).otherwise(host)
    key = F.coalesce(F.length(_setting(ACCESS_KEY)) > 0, F.lit(False))
    out = items.select(
        "deployment",
        "ordinal",
        F.concat(host, F.lit(":"), port.cast("string")).alias("endpoint"),
        host.alias("redis_host"),
        port.alias("port"),
        name.alias("cluster_name"),
        policy.alias("policy"),
        F.coalesce(policy == F.lit(SHARDED_POLICY), F.lit(False)).alias("sharded"),
        ssl.alias("ssl_verify"),
        _int_setting(POLL_INTERVAL, DEFAULT_POLL_INTERVAL_S).alias("poll_interval_s"),
        _int_setting(BATCH_SIZE, DEFAULT_BATCH_SIZE).alias("batch_size"),
        key.alias("has_access_key"),
        *([F.col("_item")] if keep_settings else []),
    )
    return out


def validate_registry(registry: DataFrame, identity_auth: bool = False) -> DataFrame:
    """The first reason a registry entry cannot be polled, or null."""
    problem = (
        F.when(F.col("redis_host") == "", F.lit("missing host"))
        .when(~F.col("has_access_key") & F.lit(not identity_auth), F.lit("missing access key"))
        .when(
            F.col("port").isNull() | F.col("poll_interval_s").isNull() | F.col("batch_size").isNull(),
            F.lit("bad setting"),
        )
    )
    return registry.select("deployment", "ordinal", "endpoint", problem.alias("problem"))


def endpoint_labels(registry: DataFrame) -> DataFrame:
    """One ``(endpoint, redis_host, cluster_name)`` per configured endpoint.

    When several entries name the same endpoint, the least deployment and then
    ordinal wins. Entries with an empty host match nothing.
    """
    r = registry.where((F.col("redis_host") != "") & F.col("endpoint").isNotNull())
    best = r.groupBy("endpoint").agg(
        F.min_by(F.struct("redis_host", "cluster_name"), F.struct("deployment", "ordinal")).alias("_l")
    )
    return best.select(
        "endpoint", F.col("_l.redis_host").alias("redis_host"), F.col("_l.cluster_name").alias("cluster_name")
    )


def poll_intervals(registry: DataFrame) -> DataFrame:
    """``(endpoint, poll_interval_s)``: the setting of the least deployment and then ordinal that names the endpoint."""
    named = registry.where((F.col("redis_host") != "") & F.col("endpoint").isNotNull())
    return named.groupBy("endpoint").agg(
        F.min_by(F.struct("poll_interval_s"), F.struct("deployment", "ordinal")).alias("_s")).select("endpoint", "_s.poll_interval_s")
