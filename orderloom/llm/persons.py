"""Detect person names among capitalised words and find their other mentions in the same text.

Patterns only generate candidate words. Joins resolve them, first against corpus-wide word statistics and then against
the names found in the same text. The cost therefore scales with the word count, regardless of the number of names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    length,
    lower,
    split,
    when,
    zeroifnull,
)

from orderloom.llm.entities import (
    NAME_GAP_PATTERN,
    has_lowercase_name,
    is_given_name,
    stem_of,
    with_candidate_words,
)
from orderloom.llm.names import (
    FUNCTION_WORDS,
    NON_PERSON_WORDS,
    AMBIGUOUS_FAMILY_NAMES,
    AMBIGUOUS_GIVEN_NAMES,
)
from orderloom.operators.joins import (
    BROADCAST_KEYS,
    broadcast_if_small,
    hint_shuffle_join,
    skew_join,
)
from orderloom.sources.storage import checkpoint

# A run with more distinctive words than this is treated as a heading or a list, not a name.
MAX_NAME_WORDS = 4

_IS_WORD = "coalesce(kind IN ('name', 'word'), false)"


def _explode_parts(texts: DataFrame) -> DataFrame:
    """Explode numbered `texts` into one row per part, with its index (`place`) and left context (`before`)."""
    suffix_expr = "if(part.kind IS NULL, right(part.surface, 16), if(part.kind IN ('name', 'word'), '', '.'))"
    context_expr = f"slice(array_prepend(transform(parts, part -> {suffix_expr}), '.'), 1, size(parts))"
    explode_expr = f"posexplode(zip_with(parts, {context_expr}, (part, before) -> struct(part, before))) AS (place, own)"
    return texts.selectExpr("number", explode_expr).select(
        "number", "place", "own.part.*", "own.before"
    )


def _extract_candidate_words(parts: DataFrame) -> DataFrame:
    """Return candidate words with their `stem`, a sentence-start flag (`opens`) and a `run` id for adjacent words."""
    text_window = Window.partitionBy("number").orderBy("place")
    left_context = col("before")
    continues_run = left_context.rlike(NAME_GAP_PATTERN) & (
        col("place") - lag("place").over(text_window) <= 2
    )
    starts_sentence = ~left_context.rlike(NAME_GAP_PATTERN) & ~left_context.rlike(
        r"[\p{L}\d,;] \z"
    )
    return (
        parts.filter(_IS_WORD)
        .withColumns(
            {
                "stem": stem_of(col("surface")),
                "opens": starts_sentence,
                "joined": continues_run,
            }
        )
        .withColumn("run", count_if(expr("joined IS NOT TRUE")).over(text_window))
    )


def _neighbour_matches(condition: str, offset: int) -> Column:
    """Return whether the word `offset` positions away in the same run satisfies `condition`."""
    return lead(expr(condition), offset, False).over(
        Window.partitionBy("number", "run").orderBy("place")
    )


def _classify_word_forms(words: DataFrame, corpus: DataFrame) -> DataFrame:
    """Flag whether each lowercase `form` in `words` is a `given` name and whether it is an `ordinary` word.

    Given names come from the name lists or are learned from mentions with a title. Ordinary words come from the word
    lists, or occur in lowercase in `corpus` more often than they occur as candidates.
    """
    form_stats = words.groupBy(lower("surface").alias("form")).agg(
        count("*").alias("proposed"),
        expr("bool_or(kind = 'name' AND style <> 'family') AS learned"),
    )
    form_stats = checkpoint(form_stats)
    form_count = form_stats.count()
    tokens = corpus.select(explode(split("text", " ")).alias("form"))
    if form_count <= BROADCAST_KEYS:
        tokens = tokens.join(broadcast(form_stats.select("form")), "form", "left_semi")
    form = col("form")
    is_listed_name = is_given_name(col("form"))
    is_common_word = form.isin(
        *FUNCTION_WORDS, *AMBIGUOUS_GIVEN_NAMES, *AMBIGUOUS_FAMILY_NAMES
    ) | (length(form) == 1)
    form_flags = form_stats.join(tokens.groupBy("form").count(), "form", "left").select(
        "form",
        (
            is_listed_name | form.isin(AMBIGUOUS_GIVEN_NAMES) | expr("learned IS TRUE")
        ).alias("given"),
        (
            is_common_word | (~is_listed_name & (zeroifnull("count") > col("proposed")))
        ).alias("ordinary"),
    )
    return broadcast_if_small(form_flags, form_count)


def _named(words: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (number, stem, ordinary) for words that are part of a person name somewhere in their text.

    A name requires a title, a given name followed by another word, or two adjacent distinctive words in a run that
    names no place or organisation. In a run of three or more words, a sentence-initial word is distinctive only if it
    is a given name.
    """
    form = col("form")
    run_window = Window.partitionBy("number", "run")
    may_be_name = (
        ~col("ordinary")
        & col("surface").rlike(r"\p{Ll}")
        & ~bool_or(form.isin(NON_PERSON_WORDS)).over(run_window)
    )
    flagged_words = (
        skew_join(
            words.withColumn("form", lower("surface")),
            _classify_word_forms(words, corpus),
            "form",
        )
        .withColumns(
            {
                "may_follow": ~form.isin(FUNCTION_WORDS),
                "size": count("*").over(run_window),
            }
        )
        .withColumn("distinctive", may_be_name & expr("given OR NOT opens OR size < 3"))
    )
    is_unambiguous = ~col("ordinary") | _neighbour_matches(
        "NOT ordinary AND NOT given", 1
    )
    flagged_words = flagged_words.withColumns(
        {
            "leads": col("given")
            & _neighbour_matches("may_follow", 1)
            & is_unambiguous,
            "paired": (
                _neighbour_matches("distinctive", -1)
                | _neighbour_matches("distinctive", 1)
            )
            & (count_if("distinctive").over(run_window) <= MAX_NAME_WORDS),
        }
    )
    is_name_word = expr(
        "kind = 'name' OR leads OR distinctive AND paired"
    ) | _neighbour_matches("leads", -1)
    name_words = flagged_words.withColumn("named", is_name_word).filter("named")
    return name_words.groupBy("number", "stem").agg(
        bool_or("ordinary").alias("ordinary")
    )


def resolve_names(parsed_texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the parts (number, place, kind, surface, style) of `parsed_texts`, with only persons tagged as names.

    `parsed_texts` should be materialised, and `corpus` holds all texts. Once a text names a person, each word of the
    name counts as a mention in that text when capitalised or uppercase, or when lowercase next to another name word.
    A name that is also an ordinary word counts on its own only when capitalised mid-sentence.
    """
    names = checkpoint(
        _named(
            checkpoint(_extract_candidate_words(_explode_parts(parsed_texts))), corpus
        )
    )
    stems = names.groupBy("number").agg(collect_list("stem").alias("stems"))
    parts = col("parts")
    expanded_parts = with_candidate_words(
        parts, any_case=has_lowercase_name(parts, col("stems"))
    )
    with_stems = parsed_texts.join(hint_shuffle_join(stems), "number", "left")
    part_rows = checkpoint(
        _explode_parts(
            with_stems.withColumn(
                "parts", when(isnull("stems"), parts).otherwise(expanded_parts)
            )
        )
    )

    words = _extract_candidate_words(part_rows).join(
        hint_shuffle_join(names), ["number", "stem"], "left"
    )
    surface = col("surface")
    is_known = "ordinary IS NOT NULL"
    is_unambiguous = "ordinary IS FALSE"
    next_to_known, next_to_unambiguous = (
        _neighbour_matches(cond, -1) | _neighbour_matches(cond, 1)
        for cond in (is_known, is_unambiguous)
    )
    is_mid_sentence = surface.rlike(r"\p{Ll}") & ~col("opens")
    is_mention = when(
        surface.rlike(r"^\p{Ll}"),
        next_to_unambiguous | (expr(is_unambiguous) & next_to_known),
    ).otherwise(
        expr(f"kind = 'name' OR {is_unambiguous}") | next_to_known | is_mid_sentence
    )
    resolved = words.withColumn("kind", when(expr(is_known) & is_mention, "name"))
    columns = ["number", "place", "kind", "surface", "style"]
    return (
        part_rows.filter(f"NOT {_IS_WORD}")
        .select(*columns)
        .union(checkpoint(resolved.select(*columns)))
    )
