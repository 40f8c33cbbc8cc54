"""Pseudonymisation of personal data (PII) with realistic surrogates that hide identities and keep the text natural.

An entity is a (kind, value) pair, normalised for case and punctuation. Across the corpus, each entity always maps to
the same surrogate, surrogates are unique, and no surrogate collides with a real entity in the corpus.
"""

import re
import string
from collections.abc import Callable, Sequence
from itertools import count, filterfalse

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    left,
    length,
    lit,
    lower,
    mode,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderloom.functions.nested import typed_literal
from orderloom.llm.entities import ALPHANUMERIC, has_entity, stem_of, split_text_parts
from orderloom.llm.frames import wrap_row, unwrap_row
from orderloom.llm.names import CASE_ENDING, HAN, HARD_ENDINGS, SCRIPTS, Script
from orderloom.llm.persons import resolve_names
from orderloom.operators.joins import broadcast_if_small, hint_shuffle_join, stack
from orderloom.sources.storage import checkpoint, scratch_folder, store

# Each character is replaced from the first alphabet whose pattern it matches. Others, such as punctuation, are kept.
ALPHABETS = (
    ("[0-9]", string.digits),
    (r"[\p{IsCyrillic}&&\p{Ll}]", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"[\p{IsGreek}&&\p{Ll}]", "αβγδεζηθικλμνξοπρστυφχψω"),
    (HAN.letter, HAN.sounds[0]),
    (r"\p{Lu}", string.ascii_uppercase),
    (r"\p{L}", string.ascii_lowercase),
)

# Entity kinds whose punctuation is only formatting.
NUMERIC_KINDS = ("phone", "card", "national_id", "iban")

# If no unused value in the original format is found within this many attempts, each further attempt appends a digit.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

_SPANS_SCHEMA = "array<struct<kind: string, start: int, length: int>>"


def _seeded_index(size: Column | int, *salt: Column | int) -> Column:
    """Return an index in [0, `size`) derived from the entity's keyed `seed`."""
    return pmod(xxhash64("seed", *map(lit, salt)), size).cast("int")


def _seeded_char(alphabet: str, *salt: Column | int) -> Column:
    return substring(lit(alphabet), _seeded_index(len(alphabet), *salt) + 1, 1)


def _map_and_join(items: Column, map_fn: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(items, map_fn), "")


def _case_when(*cases: tuple[Column, Column], otherwise: Column) -> Column:
    return coalesce(*(when(condition, value) for condition, value in cases), otherwise)


def _randomise_chars(value: Column) -> Column:
    """Replace each character of `value` with a random one of the same class. Hexadecimal values stay hexadecimal."""

    def randomise_with(alphabets: Sequence[tuple[str, str]]) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            cases = [
                (char.rlike(pattern), _seeded_char(alphabet, index))
                for pattern, alphabet in alphabets
            ]
            return _case_when(*cases, otherwise=char)

        return _map_and_join(split(value, ""), replace_char)

    random_hex = randomise_with(
        [ALPHABETS[0], ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF")]
    )
    return when(value.rlike(r"^[\p{XDigit}:]+$"), random_hex).otherwise(
        randomise_with(ALPHABETS)
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, string.digits, "0246813579"))
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _generate_card_number(value: Column) -> Column:
    """Generate a card number of the same network and length that passes the Luhn check if the original does."""
    indexes = sequence(lit(3), length(value))
    body = concat(
        substring(value, 1, 1),
        _map_and_join(indexes, lambda index: _seeded_char(string.digits, index)),
    )
    return concat(
        body,
        pmod(_luhn_sum(value) - _luhn_sum(concat(body, lit("0"))), 10).cast("string"),
    )


def _generate_name(script: Script, attempt: int) -> Column:
    """Pick a common name in the entity's style on the first attempt, and progressively longer synthetic ones after."""

    def pick_for_style(words_by_style: dict[str, list[str]]) -> Column:
        choices = typed_literal(words_by_style, "map<string, array<string>>")[
            coalesce("style", lit("family"))
        ]
        return choices[_seeded_index(F.size(choices))]

    def generate_syllable(index: Column) -> Column:
        return concat(
            *(
                _seeded_char(alphabet, index, position)
                for position, alphabet in enumerate(script.sounds)
            )
        )

    if attempt == 0:
        is_irregular = re.compile(script.irregular).search
        return pick_for_style(
            {
                style: list(filterfalse(is_irregular, names))
                for style, names in script.names.items()
            }
        )
    stem = _map_and_join(
        sequence(lit(1), lit(script.syllables + (attempt - 1) // 2)), generate_syllable
    )
    return concat(stem, pick_for_style(script.endings))


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for an entity (kind, value, style, seed)."""
    kind, value = col("kind"), col("value")
    name_cases = [
        (value.rlike(script.letter), _generate_name(script, attempt))
        for script in SCRIPTS
    ]
    suffix = when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    candidate = _case_when(
        (
            kind == "name",
            stem_of(_case_when(*name_cases[:-1], otherwise=name_cases[-1][1])),
        ),
        (kind == "card", _generate_card_number(value)),
        (
            kind == "ipv4",
            concat_ws(
                ".",
                _seeded_index(223, 0) + 1,
                _seeded_index(256, 1),
                _seeded_index(256, 2),
                _seeded_index(254, 3) + 1,
            ),
        ),
        otherwise=concat(
            _randomise_chars(left(value, length(value) - length(suffix))), suffix
        ),
    )
    return concat(
        candidate,
        *(
            _seeded_char(string.digits, -extra)
            for extra in range(MAX_FORMAT_PRESERVING_ATTEMPTS, attempt + 1)
        ),
    )


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique `surrogate` to each entity. `entities_df` (kind, value, style) must be distinct and materialised.

    Each round generates a candidate for every unassigned entity. A candidate is rejected if it collides with a real
    value, an assigned surrogate, or the candidate of an entity with a lower value. Rejected entities are retried.
    """
    reserved_df = entities_df.selectExpr("kind", "value AS surrogate")
    assigned_df = entities_df.selectExpr("kind", "value AS surrogate", "value").limit(0)
    remaining = entities_df.count()
    with scratch_folder(entities_df.sparkSession) as scratch_dir:
        for attempt in count():
            if not remaining:
                return checkpoint(assigned_df)
            inner_hash = sha2(
                concat_ws("\n", lit(secret_key), lit(attempt), "kind", "value"), 256
            )
            seeded_df = entities_df.withColumn(
                "seed", sha2(concat(lit(secret_key), inner_hash), 256)
            )
            pending_df = seeded_df.join(
                hint_shuffle_join(assigned_df), ["kind", "value"], "left_anti"
            )
            candidates_df = stack(
                [
                    pending_df.select(
                        "kind", _generate_candidate(attempt).alias("surrogate"), "value"
                    ),
                    reserved_df,
                ]
            )
            resolved_df = candidates_df.groupBy("kind", "surrogate").agg(
                expr("if(count(value) = count(*), min(value), NULL) AS value")
            )
            accepted_df = store(resolved_df.filter("value IS NOT NULL"), scratch_dir)
            assigned_df, reserved_df = assigned_df.union(
                accepted_df
            ), reserved_df.union(accepted_df.drop("value"))
            remaining -= accepted_df.count()


def _normalise_mention(kind: Column, surface: Column) -> Column:
    """Normalise a surface form to the canonical value shared by all mentions of the entity."""
    cleaned = when(
        kind.isin(*NUMERIC_KINDS), regexp_replace(surface, f"[^{ALPHANUMERIC}]", "")
    ).otherwise(surface)
    return (
        when(kind == "secret", surface)
        .when(kind == "name", stem_of(surface))
        .otherwise(lower(cleaned))
    )


def _match_mention_format(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Format the surrogate to match a mention's letter case, grammatical case ending and punctuation."""

    def fill_slot(slot: Column, char: Column) -> Column:
        cased = when(slot.rlike(r"\p{Lu}$"), upper(char)).otherwise(char)
        return concat_ws("", left(slot, length(slot) - 1), cased)

    slots = regexp_extract_all(surface, lit(f"[^{ALPHANUMERIC}]*[{ALPHANUMERIC}]"), 0)
    formatted = array_join(
        zip_with(
            slots, regexp_extract_all(surrogate, lit(f"[{ALPHANUMERIC}]"), 0), fill_slot
        ),
        "",
    )
    ending = regexp_extract(lower(surface), CASE_ENDING, 0)
    name = concat(
        surrogate,
        coalesce(typed_literal(HARD_ENDINGS, "map<string, string>")[ending], ending),
    )
    capitalised = when(surface.rlike(r"\p{Ll}"), initcap(name)).otherwise(upper(name))
    name = when(surface.rlike(r"^\p{Ll}"), name).otherwise(capitalised)
    return _case_when(
        (kind == "name", name),
        (kind.isin("secret", "ipv4"), surrogate),
        otherwise=formatted,
    )


def _replace_entities(parts_df: DataFrame, secret_key: str) -> DataFrame:
    """Replace the mentions in `parts_df` with surrogates and reassemble each text as (number, text, entities)."""
    kind, surface = col("kind"), col("surface")
    mentions_df = parts_df.filter(kind.isNotNull()).withColumn(
        "value", _normalise_mention(kind, surface)
    )
    entities_df = checkpoint(
        mentions_df.groupBy("kind", "value").agg(
            mode("style", deterministic=True).alias("style")
        )
    )
    surrogates_df = broadcast_if_small(
        assign_surrogates(entities_df, secret_key), entities_df.count()
    )
    replaced_df = mentions_df.join(surrogates_df, ["kind", "value"])
    replaced_df = replaced_df.withColumn(
        "surface", _match_mention_format(kind, surface, col("surrogate"))
    )

    all_parts_df = stack(
        df.select("number", "place", "kind", "surface")
        for df in (parts_df.filter(kind.isNull()), replaced_df)
    )
    preceding_window = (
        Window.partitionBy("number")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = all_parts_df.withColumn(
        "start", zeroifnull(F.sum(length(surface)).over(preceding_window)).cast("int")
    )
    texts_df = offsets_df.groupBy("number").agg(
        expr("sort_array(collect_list(struct(place, kind, start, surface))) AS own")
    )
    return texts_df.selectExpr(
        "number",
        "array_join(own.surface, '') AS text",
        "transform(filter(own, part -> part.kind IS NOT NULL),"
        " part -> struct(part.kind, part.start, length(part.surface) AS length)) AS entities",
    )


def pseudonymise(documents: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII throughout each `text` and add `entities`, the (kind, start, length) spans of the surrogates.

    Supported kinds are name, email, phone, card, iban, national_id, ipv4, ipv6 and secret. Surrogates preserve the
    script, case and punctuation of each mention, the gender of a given name, the country of a phone number or account,
    and the validity of a card number. They are derived from `secret_key` and depend on the corpus only when there is
    a collision. The key appears in query plans, so treat those as secret too. Offsets are zero-based, in code points.

    Names are detected as described in `resolve_names`, in time linear in the text length. The corpus is scanned once
    and checkpointed. Texts with no detected PII, including null and empty ones, pass through unchanged without a
    shuffle. All rows are kept, and duplicate rows get identical texts. Other columns pass through, except that an
    existing `entities` column is replaced. Empty input produces empty output.
    """
    if not secret_key:
        raise ValueError("surrogates need a secret key")
    scanned_df = checkpoint(wrap_row(documents, is_found=has_entity(col("text"))))
    text = col("row.text")
    clean_df = scanned_df.filter("NOT is_found").select(
        "row", text, array().cast(_SPANS_SCHEMA).alias("entities")
    )
    pii_df = scanned_df.filter("is_found").select(
        monotonically_increasing_id().alias("number"),
        col("row").withField("text", lit(None).cast("string")).alias("row"),
        split_text_parts(text).alias("parts"),
    )
    pii_df = checkpoint(pii_df)
    parts_df = resolve_names(pii_df.drop("row"), scanned_df.select(text))
    replaced_df = (
        _replace_entities(parts_df, secret_key)
        .join(hint_shuffle_join(pii_df.select("number", "row")), "number")
        .drop("number")
    )
    return unwrap_row(clean_df.unionByName(replaced_df), "text", "entities")
