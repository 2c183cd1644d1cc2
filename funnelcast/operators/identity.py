"""Identity matching between conversions (enrolments) and touches (leads).

A touch matches a conversion when their e-mail hash or phone hash is equal and
the touch is not later than the conversion. A literal ``a = b OR c = d`` join
plans as a nested loop, and every blank contact shares one hash, so:

- both keys go through one equi-join: each row is exploded into an ('e',
  e-mail hash) and a ('p', phone hash) record, so each table is scanned once;
- the earliest matching touch is computed from one row per key (the earliest
  touch of each hash): if any touch of a key precedes the conversion, the
  earliest does, so the join is many-to-one;
- a contact shared by many rows, above all the blank one, is spread over all tasks
  (:mod:`funnelcast.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.contacts import BLANK_HASH
from funnelcast.operators.skew import spread_hot_keys
from funnelcast.workspace import checkpoint_dir

UNIT_KEYS = ["business_key", "brand_name", "inscricao_ts"]
EMAIL, PHONE = "e", "p"

# Fewest partitions that the lead-time view, which is fixed SQL, spreads the blank hash's rows over.
MIN_SALT_BUCKETS = 32


def salt_buckets_for(spark: SparkSession) -> int:
    return max(MIN_SALT_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _is_blank(c: Column) -> Column:
    return c.eqNullSafe(F.lit(BLANK_HASH))


def _keyed(email: Column, phone: Column) -> Column:
    """An array of (kind, key) records: one per identity key of a row."""
    return F.array(F.struct(F.lit(EMAIL).alias("kind"), email.alias("key")),
                   F.struct(F.lit(PHONE).alias("kind"), phone.alias("key")))


def earliest_touch_per_key(touches: DataFrame, touch_time: str = "dt_lead") -> DataFrame:
    """(kind, key, first): the earliest touch of every e-mail and phone hash.

    A plain min aggregate, combined map-side, so a hot key is one row per task.
    """
    keyed = touches.select(touch_time, F.inline(_keyed(F.col("email_hash"), F.col("phone_hash"))))
    return keyed.groupBy("kind", "key").agg(F.min(touch_time).alias("first"))


def earliest_match(conversions: DataFrame, touches: DataFrame, conv_time: str = "inscricao_ts",
                   touch_time: str = "dt_lead", unit_keys=UNIT_KEYS, match_blank: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """One row per distinct unit with ``first_contact_ts``, NULL when nothing matches.

    ``match_blank=False`` never counts a shared hash of the empty text. ``partitions``
    is how many tasks a hot contact is spread over, by default as many as a shuffle has.
    """
    conv = conversions.select(*unit_keys, F.inline(_keyed(F.col("email_hash"), F.col("phone_hash"))))
    firsts = earliest_touch_per_key(touches, touch_time)
    if not match_blank:
        firsts = firsts.where(~_is_blank(F.col("key")))
    conv, firsts = spread_hot_keys(conv, firsts, ["kind", "key"], list(unit_keys), partitions)
    joined = conv.join(firsts, ["kind", "key", "_piece"], "left")
    usable = F.when(F.col("first") <= F.col(conv_time), F.col("first"))
    return joined.groupBy(*unit_keys).agg(F.min(usable).alias("first_contact_ts"))


def identity_pairs(conversions: DataFrame, touches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every (conversion row, earlier touch row) pair sharing a non-blank hash.

    One equi-join on (kind, key) with blank keys removed first. A pair equal on
    both keys meets twice, once per kind; only its e-mail meeting is kept and
    labelled 'both'. Repeated rows on either side give repeated pairs.
    """
    c = conversions.select("business_key", "inscricao_ts", *carry,
                           F.col("email_hash").alias("c_email"), F.col("phone_hash").alias("c_phone"),
                           F.inline(_keyed(F.col("email_hash"), F.col("phone_hash"))))
    t = touches.select("lead_sk", "dt_lead",
                       F.col("email_hash").alias("t_email"), F.col("phone_hash").alias("t_phone"),
                       F.inline(_keyed(F.col("email_hash"), F.col("phone_hash"))))
    same_email = (F.col("c_email") == F.col("t_email")) & ~_is_blank(F.col("c_email"))
    same_phone = (F.col("c_phone") == F.col("t_phone")) & ~_is_blank(F.col("c_phone"))
    by_email = F.col("kind") == F.lit(EMAIL)
    pairs = (c.where(~_is_blank(F.col("key")))
             .join(t.where(~_is_blank(F.col("key"))), ["kind", "key"])
             .where((F.col("dt_lead") <= F.col("inscricao_ts")) & (by_email | ~same_email)))
    matched_on = (F.when(by_email & same_phone, F.lit("both")).when(by_email, F.lit("email"))
                  .otherwise(F.lit("phone")))
    return pairs.select("business_key", "inscricao_ts", "lead_sk", "dt_lead", matched_on.alias("matched_on"),
                        *carry)


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014): each round is a few
    aggregations and joins keyed by vertex, and converges in a logarithmic
    number of rounds. The minimum of a high-degree vertex is one row, aggregated
    before the shuffle. These minima are checkpointed before they are joined back
    to the edges: both sides of the join are then shuffled for it alone, so that
    adaptive execution can split the edges of one vertex over many tasks. Lineage is cut every round with a checkpoint in the
    session's shared checkpoint folder. ``vertices`` has ``id``; ``edges`` has
    ``src`` and ``dst``. Returns ``id, component``.
    """
    checkpoint_dir(spark)

    def normalise(df, a, b):
        return df.where(F.col(a) != F.col(b)).select(
            F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()

    def counted_checkpoint(df):
        observation = Observation("edges")
        saved = df.observe(observation, F.count(F.lit(1)).alias("n")).checkpoint()
        return saved, observation.get["n"]

    e, n = counted_checkpoint(normalise(edges, "src", "dst"))
    for _ in range(max_rounds):
        # Large star: every node links its larger neighbours to its smallest neighbour-or-self.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint()
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(
            F.col("v").alias("a"), F.col("m").alias("b"))
        e1 = normalise(large, "a", "b")
        # Small star: every node links itself and its smaller neighbours to the smallest of them.
        e1 = e1.checkpoint()
        low2 = e1.groupBy("v").agg(F.min("u").alias("m")).checkpoint()
        small = e1.join(low2, "v").select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            low2.select(F.col("v").alias("a"), F.col("m").alias("b")))
        e2, n2 = counted_checkpoint(normalise(small, "a", "b"))
        # Both are sets: equal sizes and one inclusion mean no change. The size is
        # observed while checkpointing, so the exact test runs only when it can pass.
        converged = n2 == n and e2.exceptAll(e).isEmpty()
        e, n = e2, n2
        if converged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    root = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("root"))
    return vertices.select("id").distinct().join(root, "id", "left").select(
        "id", F.coalesce(F.col("root"), F.col("id")).alias("component"))
