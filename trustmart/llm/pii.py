"""Pseudonymise PII with keyed, format-preserving surrogates, using only Spark SQL functions.

Regexes detect emails, network addresses, SSNs, IBANs, card and phone numbers, labelled secrets and names. A surrogate
preserves the length, punctuation, case and script of its mention. Listed given names keep their gender, cards and
IBANs their checksum, and IBANs and phone numbers their country. A name is detected by a leading title, listed given
name or introduction phrase, and its parts are then replaced throughout the text.

An entity is a normalised mention, so all its formatting variants map to one surrogate across the corpus. Surrogates
that collide with each other or with a real entity are regenerated, and lengthened if the format has too few values
left. Given names are instead permuted within their list, with none mapped to itself. Anyone who has the key can test
guesses, and it appears in Spark query plans, so keep both secret. IPv6 addresses are matched without being expanded.

The full text is scanned. Texts without PII, including null and empty ones, pass through unchanged and without a
shuffle. If several entities generate the same surrogate, the smallest keeps it. Duplicate rows are rewritten
identically. Empty input gives empty output. Output columns overwrite columns of the same name; all others are kept.
"""

import hmac
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.pii_lexicon import (
    ALPHABETS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    INTRODUCTION_PHRASES,
    ENTITY_PATTERNS,
    TITLES,
)
from trustmart.llm.tasks import stored
from trustmart.operators.joins import lookup_join, union_all

MAX_FORMAT_PRESERVING_ATTEMPTS = 4

_SYMBOL = r"[\p{L}\p{N}]"
_NOT_SYMBOL = r"[^\p{L}\p{N}]"
_DIGITS = {r"\d": "0123456789"}
_HEX_DIGITS = _DIGITS | {"[a-f]": "abcdef"}
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GENDERED_SUFFIX_PATTERN = rf"(?<=\p{{L}}{{2}})(?:{'|'.join(GENDERED_SUFFIXES)})"
_NAME_PART_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)?"
_FULL_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)})(?: {_NAME_PART_PATTERN}){{1,2}}"
_INTRODUCED_NAME_PATTERN = rf"(?<=(?iu:{'|'.join(INTRODUCTION_PHRASES)}) ){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,2}}"
_PERSON_PATTERN = rf"(?=\p{{Lu}})(?:{_FULL_NAME_PATTERN}|{_INTRODUCED_NAME_PATTERN})"
_ALPHANUMERIC_ID_PATTERN = "|".join(
    ENTITY_PATTERNS[kind].pattern for kind in ("ipv6_address", "mac_address", "iban")
)
_NUMERIC_ID_PATTERN = "|".join(
    ENTITY_PATTERNS[kind].pattern for kind in ("ip_address", "ssn", "card", "phone")
)
# The lookaheads reject ordinary words early, without trying every pattern in the group.
_IDENTIFIER_PATTERN = "|".join(
    [
        ENTITY_PATTERNS["email"].pattern,
        ENTITY_PATTERNS["secret"].pattern,
        rf"(?=..[\d:-]|\d)(?:{_ALPHANUMERIC_ID_PATTERN})",
        rf"(?=[\d+(])(?:{_NUMERIC_ID_PATTERN})",
    ]
)
_BEFORE = f"(?<!{_SYMBOL})(?:"
_AFTER = f")(?!{_SYMBOL})"


def _select_by_kind(
    kind: Column, choices: Mapping[str, Column], default: Column
) -> Column:
    return F.coalesce(
        *[F.when(kind == name, choice) for name, choice in choices.items()], default
    )


def _build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches any identifier, or any part of a full name found in this text."""
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(_BEFORE + _PERSON_PATTERN + _AFTER), 0), " "
    )
    name_parts = F.array_except(
        F.regexp_extract_all(full_names, F.lit(r"\p{L}{2,}"), 0), F.lit(TITLES)
    )
    return F.concat(
        F.concat_ws("|", F.lit(_BEFORE + _IDENTIFIER_PATTERN), name_parts),
        F.lit(_AFTER),
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each ``mention`` into its ``kind``, preserved ``head`` and ``tail``, ``body`` and normalised ``entity``."""
    mention = F.col("mention")
    kind = F.col("kind")
    body = F.col("body")
    identifier_kinds = [
        F.when(mention.rlike(f"^(?:{spec.pattern})$"), name)
        for name, spec in ENTITY_PATTERNS.items()
    ]
    name_kind = F.when(mention.isin(_ALL_GIVEN_NAMES), "given_name").when(
        mention.rlike(r"^\p{L}+$"), "family_name"
    )
    prefixes = {
        name: F.regexp_extract(mention, f"^(?:{spec.kept_start})", 0)
        for name, spec in ENTITY_PATTERNS.items()
    }
    suffix_patterns = {
        name: spec.kept_end for name, spec in ENTITY_PATTERNS.items() if spec.kept_end
    } | {"family_name": _GENDERED_SUFFIX_PATTERN}
    suffixes = {
        name: F.regexp_extract(mention, f"(?:{pattern})$", 0)
        for name, pattern in suffix_patterns.items()
    }
    alphanumeric_body = F.lower(F.regexp_replace(body, _NOT_SYMBOL, ""))
    entity_by_kind = dict.fromkeys(
        ("mac_address", "iban", "ssn", "card", "phone"), alphanumeric_body
    )
    return (
        mentions.withColumn(
            "kind", F.coalesce(*identifier_kinds, name_kind, F.lit("secret"))
        )
        .withColumns(
            {
                "head": _select_by_kind(kind, prefixes, F.lit("")),
                "tail": _select_by_kind(kind, suffixes, F.lit("")),
            }
        )
        .withColumn(
            "body",
            F.expr(
                "substr(mention, length(head) + 1, length(mention) - length(head) - length(tail))"
            ),
        )
        .withColumn("entity", _select_by_kind(kind, entity_by_kind, F.lower(body)))
    )


def _randomize_chars(
    value: Column, seed: Column, alphabets: Mapping[str, str] = ALPHABETS
) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def sample_char(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *[
                F.when(char.rlike(pattern), choices)
                for pattern, choices in alphabets.items()
            ],
            char,
        )
        return alphabet.substr(
            (F.pmod(F.xxhash64(seed, position), F.length(alphabet)) + 1).cast("int"),
            F.lit(1),
        )

    return F.array_join(F.transform(F.split(value, ""), sample_char), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_card_number(entity: Column, seed: Column) -> Column:
    payload = _randomize_chars(F.left(entity, F.length(entity) - 1), seed, _DIGITS)
    return F.concat(
        payload,
        F.pmod(
            _luhn_sum(entity) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _iban_mod97(value: Column) -> Column:
    """Return the value modulo 97, reading the letters A-Z as 10-35."""

    def append_char(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(F.split(value, ""), F.lit(0), append_char)


def _generate_iban(entity: Column, seed: Column) -> Column:
    """Generate check digits and a BBAN. The checksum covers the BBAN, then six digits for the country and check."""
    check_digits = F.left(entity, F.lit(2))
    old_bban = F.substr(entity, F.lit(3))
    new_bban = _randomize_chars(old_bban, seed)
    checksum_delta = _iban_mod97(
        F.concat(old_bban, F.lit("0000"), check_digits)
    ) - _iban_mod97(F.concat(new_bban, F.lit("000000")))
    return F.concat(
        F.format_string("%02d", F.pmod(checksum_delta - 2, F.lit(97)) + 2), new_bban
    )


def _generate_ip_address(entity: Column, seed: Column) -> Column:
    def sample_octet(octet: Column, position: Column) -> Column:
        min_value, num_values = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + F.pmod(F.xxhash64(seed, position), num_values)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(entity, r"\."), sample_octet), ".")


def _generate_candidate_surrogate(key: str, attempt: int) -> Column:
    kind, entity = F.col("kind"), F.col("entity")
    seed = F.sha2(
        F.concat_ws("\x00", F.lit(key), F.lit(str(attempt)), kind, entity), 256
    )
    if attempt >= MAX_FORMAT_PRESERVING_ATTEMPTS:
        last_two = F.right(F.regexp_replace(entity, _NOT_SYMBOL, ""), F.lit(2))
        return _randomize_chars(
            F.concat(
                entity, F.repeat(last_two, attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
            ),
            seed,
        )
    is_hexadecimal = kind.isin("ipv6_address", "mac_address", "secret") & entity.rlike(
        "^[0-9a-f:-]+$"
    )
    default = F.when(
        is_hexadecimal, _randomize_chars(entity, seed, _HEX_DIGITS)
    ).otherwise(_randomize_chars(entity, seed))
    generators = {
        "card": _generate_card_number,
        "iban": _generate_iban,
        "ip_address": _generate_ip_address,
    }
    return _select_by_kind(
        kind,
        {name: generate(entity, seed) for name, generate in generators.items()},
        default,
    )


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in a cyclic order derived from the key."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        replacements |= zip(permuted, permuted[1:] + permuted[:1], strict=True)
    return F.str_to_map(
        F.lit(",".join(f"{old}:{new}" for old, new in replacements.items()))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that matches no real entity of that kind."""
    entities = stored(entities.select("kind", "entity").distinct())
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[F.col("entity")]
        )
    ]
    # A family name's surrogate must not look like a given name, or like another stem plus a gendered suffix.
    is_reserved = F.col("surrogate").rlike(
        f"^(?:{'|'.join(_ALL_GIVEN_NAMES).lower()})$|{_GENDERED_SUFFIX_PATTERN}$"
    )
    pending = entities.filter(~is_given_name)
    for attempt in count():
        used_values = union_all(
            [entities.withColumnRenamed("entity", "surrogate"), *assigned]
        ).drop("entity")
        candidates = union_all(
            [
                pending.withColumn(
                    "surrogate", _generate_candidate_surrogate(key, attempt)
                ),
                used_values,
            ]
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity"),
            F.bool_and(F.isnotnull("entity")).alias("is_free"),
        )
        assigned.append(
            stored(deduplicated.filter(F.col("is_free") & ~is_reserved).drop("is_free"))
        )
        pending = stored(pending.join(assigned[-1], ["kind", "entity"], "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)


def _apply_original_format(body: Column, surrogate: Column) -> Column:
    """Apply the case and punctuation of ``body`` to the letters and digits of ``surrogate``."""

    def match_case(old: Column, new: Column) -> Column:
        return F.when(
            F.coalesce(old, body).rlike(r"^\p{Lu}+$"), F.upper(new)
        ).otherwise(new)

    cased_chars = F.zip_with(
        *[F.regexp_extract_all(text, F.lit(_SYMBOL), 0) for text in (body, surrogate)],
        match_case,
    )
    return F.array_join(
        F.zip_with(
            F.split(body, _SYMBOL),
            cased_chars,
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def replace_with_surrogates(
    docs: DataFrame, key: str, text_column: str = "text"
) -> DataFrame:
    """Replace the PII in each row, adding ``n_replaced`` and ``surrogates`` (kind and replacement, in text order)."""
    document = F.col("document")
    text = F.col("document")[text_column]
    wrapped = docs.select(F.struct("*").alias("document"))
    has_mentions = F.coalesce(
        text.rlike(f"{_BEFORE}{_IDENTIFIER_PATTERN}|{_PERSON_PATTERN}{_AFTER}"),
        F.lit(False),
    )
    docs_with_pii = stored(
        wrapped.filter(has_mentions)
        .withColumn("pattern", _build_mention_pattern(text))
        .select(
            document.withField(text_column, F.lit("")).alias("document"),
            F.split(text, F.col("pattern")).alias("gaps"),
            F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    mentions = stored(
        _parse_mentions(
            docs_with_pii.select(
                "row", F.posexplode("mentions").alias("place", "mention")
            )
        )
    )
    formatted = F.concat(
        "head", _apply_original_format(F.col("body"), F.col("surrogate")), "tail"
    ).alias("surrogate")
    ordered_surrogates = F.sort_array(
        F.collect_list(F.struct("place", F.struct("kind", formatted).alias("new")))
    )["new"]
    assigned = lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "entity"]
    )
    replacements = assigned.groupBy("row").agg(ordered_surrogates.alias("new"))

    def build_output(df: DataFrame, new_text: Column, surrogates: Column) -> DataFrame:
        updated_doc = document.withField(text_column, new_text).withField(
            "n_replaced", F.size(surrogates).cast("long")
        )
        return df.select(
            updated_doc.withField("surrogates", surrogates).alias("result")
        ).select("result.*")

    rewritten_text = F.array_join(
        F.zip_with(
            "gaps",
            "new.surrogate",
            lambda gap, surrogate: F.concat_ws("", gap, surrogate),
        ),
        "",
    )
    empty_surrogates = F.array().cast("array<struct<kind: string, surrogate: string>>")
    joined = docs_with_pii.join(replacements, "row", "left").withColumn(
        "new", F.coalesce("new", empty_surrogates)
    )
    rewritten_docs = build_output(joined, rewritten_text, F.col("new"))
    return build_output(wrapped.filter(~has_mentions), text, empty_surrogates).union(
        rewritten_docs
    )
