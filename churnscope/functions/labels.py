"""Fixed label mapping and the reproducible train/test split."""

from pyspark.sql import Column, functions as F

SPLIT_SEED = 42
TRAIN_SHARE = 70


def label_index(label: Column | str) -> Column:
    """'False' -> 0.0, 'True' -> 1.0, anything else (or null) -> null.

    The mapping is fixed rather than learned from label frequencies, so class 1
    always means the subscriber left, whichever label is rarer in a table.
    """
    label = F.col(label) if isinstance(label, str) else label
    return (F.when(label == F.lit("True"), F.lit(1.0))
            .when(label == F.lit("False"), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))


def split_bucket(key_text: Column, seed: int = SPLIT_SEED) -> Column:
    """First eight hex digits of md5('<seed>:' || key), as an unsigned integer, mod 100.

    A pure function of the key, so the split ignores row order and partitioning
    and needs no join: every row of one customer lands in the same part.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def split_part(key_text: Column, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> Column:
    """'train' for the first ``train_share`` percent of hash buckets, else 'test'."""
    return F.when(split_bucket(key_text, seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def customer_part(customer_id: Column | str = "customer_id", seed: int = SPLIT_SEED,
                  train_share: int = TRAIN_SHARE) -> Column:
    customer_id = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return split_part(customer_id.cast("string"), seed, train_share)
