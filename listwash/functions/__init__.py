"""Column expressions shared by every operator: missing values, rates, hashes, formats."""

from listwash.functions.exprs import (
    AS_OF,
    EPOCH_DATE,
    EPOCH_TS,
    INT_MAX,
    INT_MIN,
    all_digits,
    hash_bucket,
    is_missing,
    md5_bucket,
    norm_text,
    pct,
    rounded_mean_pct,
    typed_lit,
)
