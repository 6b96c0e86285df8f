"""Contact clusters: persons linked through shared phones or addresses.

Persons are linked when they share a current phone or an e-mail address;
clusters are the connected components of those links.  Links are never
expanded into person pairs -- a placeholder phone shared by a million
persons would give a trillion pairs.  Instead each person is joined to the
phones and addresses it carries (a bipartite graph of size linear in the
data), and the graph shrinks from round to round:

1. every key takes the smallest of its persons (an aggregation); keys of a single
   person link nothing and are left out,
2. every person points to the smallest person of its keys,
3. pointers are followed to persons that point to themselves (pointer jumping), which
   cuts the number of rounds on long chains,
4. these persons stand for all that point to them, and equal links become one.

When no key has two persons left, all pointers are followed from the last round to the
first.  The first round reads all links, each later one only what links the groups found
so far.

Joins to keys, to pointers and to sizes of clusters also compare a hash of the key.  The
second key makes Spark shuffle both sides, and only then can it split the rows of a key
that very many persons share.

Only the smallest person id of a cluster points to itself in the end.  Each round is
checkpointed to the session's shared checkpoint folder, so lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import address_key
from contact_quality.session import shared_dir


def contact_links(persons: DataFrame, phones: DataFrame) -> DataFrame:
    """(person_id, key) links of master persons to their phones and addresses."""
    nodes = persons.select("person_id").distinct()
    phone_links = (
        phones.where(F.col("phone").isNotNull())
        .select("person_id", F.concat(F.lit("T:"), F.col("phone")).alias("key"))
        .join(nodes, "person_id", "left_semi")
    )
    mail_links = persons.select(
        "person_id",
        F.concat(F.lit("E:"), address_key("email_local", "email_domain")).alias("key"),
    ).where(F.col("key").isNotNull())
    return phone_links.unionByName(mail_links).distinct()


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """``pointers`` (person_id, up) led on by those of ``onward``; the others stay."""
    onward = onward.select(
        F.col("person_id").alias("up"), F.xxhash64("person_id").alias("hash"), F.col("up").alias("next")
    )
    return (
        pointers.withColumn("hash", F.xxhash64("up"))
        .join(onward, ["up", "hash"], "left")
        .select("person_id", F.coalesce("next", "up").alias("up"), F.col("up").alias("before"))
    )


def _to_roots(pointers: DataFrame) -> DataFrame:
    """Each person with the one that its pointers lead to in the end."""
    while True:
        jumped = _follow(pointers, pointers).checkpoint()
        pointers = jumped.select("person_id", "up")
        if jumped.where(F.col("up") != F.col("before")).isEmpty():
            return pointers


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(person_id, label) with label the smallest person id of its component.

    ``links`` are (person_id, key) of ``nodes``.
    """
    shared_dir(nodes.sparkSession)
    links, levels = links.checkpoint(), []
    while True:
        shared = (
            links.groupBy("key")
            .agg(F.min("person_id").alias("up"), F.max("person_id").alias("last"))
            .where(F.col("up") < F.col("last"))
            .select("key", "up", F.xxhash64("key").alias("hash"))
        )
        pointers = (
            links.withColumn("hash", F.xxhash64("key"))
            .join(shared, ["key", "hash"])
            .groupBy("person_id")
            .agg(F.min("up").alias("up"))
            .checkpoint()
        )
        if pointers.isEmpty():
            break
        heads = pointers.select(F.col("up").alias("person_id")).distinct()
        roots = _to_roots(pointers.join(heads, "person_id"))
        levels += [pointers, roots]
        for found in (pointers, roots):
            links = links.join(found, "person_id").select(F.col("up").alias("person_id"), "key").distinct()
        links = links.checkpoint()
    labels = nodes.select("person_id", F.col("person_id").alias("up"))
    if levels:
        found = levels.pop()
        while levels:
            found = _follow(levels.pop(), found).select("person_id", "up")
        labels = _follow(labels, found)
    return labels.select("person_id", F.col("up").alias("label"))


def contact_clusters(persons: DataFrame, phones: DataFrame) -> DataFrame:
    """One row per master person: its cluster id and cluster size."""
    nodes = persons.select("person_id").distinct()
    labels = connected_components(nodes, contact_links(persons, phones))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    sizes = sizes.withColumn("hash", F.xxhash64("label"))
    return labels.withColumn("hash", F.xxhash64("label")).join(sizes, ["label", "hash"]).select(
        "person_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )
