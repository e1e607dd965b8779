"""SpotSigs fingerprints, in DataFrame functions only.

Common words are anchors.  Behind every anchor, the next ``CHAIN`` content words
before the next anchor form a chain, and the distinct chains of a text are its signatures.  Running
text is full of anchors, navigation and other page furniture is not, so equal
articles match in different surroundings.  Two texts are as alike as the
Jaccard similarity of their signature sets.

Sets whose sizes differ too much cannot be similar.  ``similar_texts`` therefore
partitions the sets by length and compares neighbouring lengths only.

Defined results: a text without a chain (null counts as empty) has one signature,
its whole text; it equals only itself.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "au avec dans des du en est et la le les par pas pour que qui sur un une "
    "al con de del el las lo los no para por se su y")
CHAIN = 2
#: Stands for an anchor in a text reduced to its words.
MARK = "\x01"


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    words = F.split(plain, r"[^\p{L}\p{N}]+")
    marked = F.array_join(F.transform(
        words, lambda word: F.when(word.isin(*sorted(set(ANCHORS.split()))), MARK).otherwise(word)), " ")
    # Every part but the first stands behind an anchor.
    parts = F.transform(F.split(marked, MARK), lambda part, at: F.when(at > 0, F.substring_index(F.trim(part), " ", CHAIN)))
    chains = F.filter(parts, lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "))) == CHAIN - 1)
    hashed = F.sort_array(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))
    # A one-element array names the set, so that it is made once and used twice.
    return F.get(F.transform(F.array(hashed), lambda found: F.when(F.size(found) > 0, found).otherwise(
        F.array(F.hash(plain)))), F.lit(0))


def fingerprint(found: Column) -> Column:
    """A signature set as text."""
    return F.array_join(F.transform(found, lambda one: F.lpad(F.hex(one.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets; 0 without comparing them if it must be below ``at_least``."""
    shorter, longer = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    return F.when(shorter >= at_least * longer, shared / (F.size(left) + F.size(right) - shared)).otherwise(0.0)


def fingerprint_texts(texts: DataFrame, **columns: str) -> DataFrame:
    """``texts`` with the signature set of column ``text`` as column ``name``, for every ``name=text``."""
    return texts.withColumns({name: signatures(F.col(text)) for name, text in columns.items()})


def similar_texts(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different signature sets at least ``threshold`` alike: ``left_set, right_set, likeness``.

    ``texts`` has a column ``text``.  Texts with equal sets count as one.  A set is
    found through its first signatures: two similar sets share one of them.
    """
    found = texts.select(signatures(F.col("text")).alias("marks")).distinct()
    size = F.size("marks")
    # A set of one partition meets sets of its own and the next longer partition.
    partition = F.floor(F.log(size.cast("double")) / -math.log(threshold - 1e-9)).cast("int")
    first = F.slice("marks", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    spots = found.select("marks", partition.alias("length_part"), F.explode(first).alias("mark"))
    longer = spots.select(F.col("marks").alias("right_set"), F.col("length_part").alias("right_part"), "mark")
    parts = spots.withColumn("right_part", F.explode(F.array("length_part", F.col("length_part") + 1)))
    ordered = (F.size("marks") < F.size("right_set")) | (
        (F.size("marks") == F.size("right_set")) & (F.col("marks") < F.col("right_set")))
    return (
        parts.join(longer, ["mark", "right_part"]).where(ordered)
        .where(F.size("marks") >= threshold * F.size("right_set") - 1e-9)
        .select(F.col("marks").alias("left_set"), "right_set").distinct()
        .withColumn("likeness", likeness(F.col("left_set"), F.col("right_set"), threshold - 1e-9))
        .where(F.col("likeness") >= threshold))
