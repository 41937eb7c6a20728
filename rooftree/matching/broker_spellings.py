"""Resolve spelling variants of a broker name to a single firm."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.components import groups_by_shared_token
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import repartition_if_small
from rooftree.plans.star import BROKER, Star

# In shorter names, a single edit is as likely to indicate a different firm as a typo.
MIN_FUZZY_MATCH_LENGTH = 10

_DIGEST_LENGTH = 64


def resolve_broker_firms(star: Star) -> DataFrame:
    """Cluster brokers by exact or fuzzy normalized name and map each to its cluster's most frequently listed broker."""
    brokers = materialize(
        star.members(BROKER).withColumn("plain", normalize_name(F.col("broker"))),
        "plain-brokers",
    )
    components = groups_by_shared_token(_blocking_tokens(brokers), "sk_broker")
    members = materialize(
        brokers.join(components, "sk_broker", "left")
        .join(star.facts().groupBy("sk_broker").count(), "sk_broker", "left")
        .select(
            "sk_broker",
            "broker",
            F.coalesce("group", "sk_broker").alias("group"),
            "count",
        )
        .fillna(0),
        "grouped-brokers",
    )
    canonical_broker = F.min(
        F.struct((-F.col("count")).alias("fewer"), "sk_broker", "broker")
    )
    firms = members.groupBy("group").agg(
        canonical_broker["sk_broker"].alias("firm_key"),
        canonical_broker["broker"].alias("firm_name"),
        F.count("*").alias("spellings"),
        F.sum("count").alias("firm_listings"),
    )
    return lookup_join(members, materialize(firms, "firms"), ["group"]).drop(
        "group", "count"
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, strip a trailing ", llc", and keep only letters and digits."""
    nfc_name = F.arrow_udf(_normalize_nfc, "string")(name)
    return F.regexp_replace(F.lower(nfc_name), r", llc\z|[^\p{L}\p{Nd}]", "")


def _normalize_nfc(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and unicodedata.normalize("NFC", name) for name in names.to_pylist()],
        pa.string(),
    )


def _blocking_tokens(brokers: DataFrame) -> DataFrame:
    """Generate blocking tokens that two brokers share exactly when their normalized names are equal or one edit apart.

    A long name yields a token with a wildcard substituted or inserted at each position: "realty", "rialty" and
    "ralty" all yield "r*alty". Any two brokers that share a token match, so no pairwise comparison is needed.
    """
    name, index = F.col("plain"), F.col("index")
    exact_tokens = brokers.filter(
        F.length(name).between(1, MIN_FUZZY_MATCH_LENGTH - 1)
    ).select("sk_broker", name.alias("token"))
    patterns = [
        F.concat(F.left(name, index), F.lit("*"), F.substr(name, index + 1 + offset))
        for offset in (0, 1)
    ]
    # Hash long patterns so that the shuffle size of a very long name stays linear in its length.
    token = F.when(
        F.length("pattern") > _DIGEST_LENGTH, F.sha2("pattern", 256)
    ).otherwise(F.col("pattern"))
    fuzzy_tokens = (
        repartition_if_small(
            brokers.filter(F.length(name) >= MIN_FUZZY_MATCH_LENGTH), "sk_broker"
        )
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn("pattern", F.explode(F.array(*patterns)))
        .select("sk_broker", token.alias("token"))
    )
    return exact_tokens.unionByName(fuzzy_tokens)
