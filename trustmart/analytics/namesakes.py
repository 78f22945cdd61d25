"""Suggest matches for accounts without an email, using fuzzy name matching within edit distance 1.

Deletion signatures avoid pairwise account comparisons. Identical names are grouped first. Two distinct
names are one edit apart if and only if deleting the same position from both makes them equal, or deleting
a character from one gives the other. Each name is therefore expanded into its single-character deletions,
and account counts and best candidates are aggregated per deletion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.operators.dedupe import top_n_per_key
from trustmart.operators.joins import lookup_join
from trustmart.session import materialize

_NAME_KEY_COLUMNS = ["country", "first", "last"]

# A slot identifies the character deleted to produce a signature. Positive slots are positions in the
# first name, and negative slots are positions in the last name.
_FULL_NAME_SLOT = 0
_ANY_POSITION = 2**31 - 1

_HASH_HALVES = ("high", "low")
# Names are hashed in chunks of this many characters. This affects performance only, not results.
_CHUNK_SIZE = 32


def _fingerprint(*values: Column | str) -> Column:
    """Hash the country and ``values`` to 128 bits so that long names do not increase shuffle size."""
    return F.struct(
        *[
            F.xxhash64(F.lit(half), "country", *values).alias(half)
            for half in _HASH_HALVES
        ]
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Return the signature (``shape``) and ``slot`` of each full name and each of its single-character deletions.

    A signature is the XOR of the hashes of a name's indexed chunks. A deletion changes one chunk and shifts later
    chunks by one character, so a running XOR yields all signatures in time linear in the name's length.
    """

    def split_into_chunks(column: str, sign: int) -> Column:
        chunks, shifted_chunks = (
            F.regexp_extract_all(
                F.substr(column, F.lit(start)), F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0
            )
            for start in (1, 2)
        )
        chunk_pairs = F.zip_with(
            chunks,
            shifted_chunks,
            lambda x, y: F.struct(x.alias("own"), y.alias("shifted")),
        )
        return F.transform(
            chunk_pairs,
            lambda pair, i: pair.withField("number", i).withField("sign", F.lit(sign)),
        )

    def hash_chunk(chunk: Column, half: str) -> Column:
        return F.when(
            chunk != "", _fingerprint("sign", "number", chunk)[half]
        ).otherwise(0)

    name_window = Window.partitionBy("name_id")
    name_part_window = Window.partitionBy("name_id", "sign")
    full_hashes, remainder_hashes = [], []
    for half in _HASH_HALVES:
        chunk_hash = hash_chunk(F.col("own"), half)
        shifted_hash = hash_chunk(F.col("shifted"), half)
        full_hash = F.bit_xor(chunk_hash).over(name_window)
        shift_delta = F.bit_xor(chunk_hash.bitwiseXOR(shifted_hash))
        suffix_delta = shift_delta.over(name_part_window).bitwiseXOR(
            shift_delta.over(name_part_window.orderBy("number"))
        )
        full_hashes.append(full_hash.alias(half))
        remainder_hashes.append(
            full_hash.bitwiseXOR(chunk_hash).bitwiseXOR(suffix_delta).alias(half)
        )

    position = F.col("at")
    edited_chunk = F.overlay(
        F.concat_ws("", F.left("own", F.lit(1)), "shifted"), F.lit(""), position, 1
    )
    deletion_hash = F.struct(
        *[
            F.col("rest")[half].bitwiseXOR(hash_chunk(edited_chunk, half)).alias(half)
            for half in _HASH_HALVES
        ]
    )
    first_position = F.when(
        (F.col("sign") == 1) & (F.col("number") == 0), _FULL_NAME_SLOT
    ).otherwise(1)
    return (
        names.select(
            "name_id",
            "seeks",
            "country",
            F.inline(
                F.concat(split_into_chunks("first", 1), split_into_chunks("last", -1))
            ),
        )
        .withColumns(
            {"whole": F.struct(*full_hashes), "rest": F.struct(*remainder_hashes)}
        )
        .withColumn("at", F.explode(F.sequence(first_position, F.length("own"))))
        .select(
            "name_id",
            "seeks",
            F.when(position == _FULL_NAME_SLOT, F.col("whole"))
            .otherwise(deletion_hash)
            .alias("shape"),
            (F.col("sign") * (F.col("number") * _CHUNK_SIZE + position)).alias("slot"),
        )
    )


def _aggregate_names(accounts: DataFrame) -> DataFrame:
    """Return each distinct name's account count, top two accounts, and whether any lacks an email (``seeks``)."""
    name_stats = accounts.groupBy(*_NAME_KEY_COLUMNS).agg(
        F.count("*").alias("accounts"), F.bool_or(F.isnull("email")).alias("seeks")
    )
    top_accounts = (
        top_n_per_key(accounts, _NAME_KEY_COLUMNS, [F.asc("account")], 2, "place")
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(F.min("account").alias("best"), F.max("account").alias("second_best"))
    )
    return name_stats.join(top_accounts, _NAME_KEY_COLUMNS).withColumn(
        "name_id", _fingerprint("first", "last")
    )


def _one_edit_matches(names: DataFrame) -> DataFrame:
    """For each name that needs a match, return the number of accounts at edit distance 1 and the best candidate.

    Each (``shape``, ``slot``) partition holds at most one name per character and position, regardless of
    the number of accounts.
    """
    signatures = _deletion_signatures(names)
    candidates = signatures.join(
        signatures.filter("seeks").select("shape"), "shape", "left_semi"
    ).join(names.select("name_id", "accounts", "best"), "name_id")

    def make_role(slot: Column | int, is_candidate: bool, is_probe: bool) -> Column:
        return F.struct(
            F.lit(slot).alias("slot"),
            F.lit(is_candidate).alias("offers"),
            F.lit(is_probe).alias("asks"),
        )

    full_name_roles = F.array(
        make_role(_FULL_NAME_SLOT, True, False), make_role(_ANY_POSITION, False, True)
    )
    deletion_roles = F.array(
        make_role(F.col("slot"), True, True),
        make_role(_ANY_POSITION, True, False),
        make_role(_FULL_NAME_SLOT, False, True),
    )
    roles = F.inline(
        F.when(F.col("slot") == _FULL_NAME_SLOT, full_name_roles).otherwise(
            deletion_roles
        )
    )
    block_entries = (
        candidates.repartition("shape")
        .select("shape", "name_id", "seeks", "accounts", "best", roles)
        .distinct()
    )

    block_window = Window.partitionBy("shape", "slot")
    is_candidate = F.col("offers")
    best_account = F.col("best")
    self_count = F.when(is_candidate, F.col("accounts")).otherwise(0)
    return (
        block_entries.withColumn(
            "others", F.sum(self_count).over(block_window) - self_count
        )
        .withColumn("top", F.min(F.when(is_candidate, best_account)).over(block_window))
        .withColumn(
            "runner_up",
            F.min(
                F.when(is_candidate & (best_account != F.col("top")), best_account)
            ).over(block_window),
        )
        .filter("seeks AND asks AND others > 0")
        .groupBy("name_id")
        .agg(
            F.sum("others").alias("near_accounts"),
            F.min(
                F.when(best_account == F.col("top"), F.col("runner_up")).otherwise(
                    F.col("top")
                )
            ).alias("near_best"),
        )
    )


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Return the candidate count and best match for each account that has no email and at least one candidate.

    Candidates are other accounts in the same country whose name is within edit distance 1.
    """
    sort_key = F.struct(
        F.isnull("signup_date").alias("undated"), "signup_date", "customer_id", "email"
    )
    accounts = customers.filter("first_name <> '' AND last_name <> ''").select(
        "customer_id",
        "email",
        "country",
        F.lower("first_name").alias("first"),
        F.lower("last_name").alias("last"),
        sort_key.alias("account"),
    )
    names = materialize(_aggregate_names(accounts))
    names_to_match = names.filter("seeks").join(
        _one_edit_matches(names), "name_id", "left"
    )

    has_exact_match = F.col("accounts") > 1
    exact_match = F.when(
        F.col("account") == F.col("best"), F.col("second_best")
    ).otherwise(F.col("best"))
    best_match = F.when(has_exact_match, exact_match).otherwise(F.col("near_best"))
    return (
        lookup_join(
            accounts.filter(F.isnull("email")),
            names_to_match,
            _NAME_KEY_COLUMNS,
            "inner",
        )
        .select(
            "customer_id",
            (F.col("accounts") - 1 + F.coalesce("near_accounts", F.lit(0))).alias(
                "candidates"
            ),
            best_match["customer_id"].alias("match_customer_id"),
            F.when(has_exact_match, 0).otherwise(1).alias("distance"),
            best_match["email"].alias("match_email"),
        )
        .filter("candidates > 0")
    )
