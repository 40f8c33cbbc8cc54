"""Detect personally identifiable information (PII) in text with Java regular expressions.

Text is split into parts (kind, surface, style). Parts with a null kind are plain text, and concatenating all surfaces
reproduces the input. A part of kind `word` is a candidate that may belong to a name. All patterns are static.
"""

import re
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    flatten,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from orderloom.llm.names import (
    CASE_ENDING,
    CYRILLIC,
    HAN,
    HAN_TITLES,
    LATIN,
    PARTICLES,
    TITLES,
)


def _regex_union(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


# Caseless scripts are also written without spaces, so only cased letters and digits suppress an entity boundary.
ALPHANUMERIC = r"\p{LC}0-9"
_START = f"(?<![{ALPHANUMERIC}])"
_END = f"(?![{ALPHANUMERIC}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_KEY_NAME = r"""(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
_ASSIGNMENT = r"""(?:= {0,3}["']?|: {0,3}(?:["']|(?=\S{0,64}\d)))"""

# Each detector is (kind, prefix to preserve, value to replace). The first match takes precedence.
DETECTORS = (
    (
        "email",
        "",
        rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}",
    ),
    ("secret", _SECRET_KEY_NAME + _ASSIGNMENT, rf"""[^\s"'&]{{5,}}[{ALPHANUMERIC}]"""),
    ("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    (
        "secret",
        "gh[opsu]_|sk-|[rs]k_live_|xox[abp]-|Bearer ",
        r"(?=\S{0,64}\d)[\w.-]{19,}[A-Za-z0-9]",
    ),
    ("iban", "[A-Z]{2}", r"\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    ("national_id", "[A-Z][12]", r"\d{8}"),
    (
        "ipv6",
        "",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    ),
)
NUMBER_DETECTORS = (
    ("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    ("card", r"(?<!\d\.)", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    ("national_id", "", r"\d{3}-\d\d-\d{4}"),
    ("phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    ("phone", r"\+\d{1,3}[ .-]|\+\d", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,12}"),
    (
        "phone",
        "0",
        r"9\d\d-?\d{3}-?\d{3}|\d{1,3}[ -]\d{3,4}[ -]\d{4}|\d(?:[ .]\d\d){4}",
    ),
)


def _detector_pattern(detectors: tuple) -> str:
    return _regex_union(f"(?:{prefix})(?:{value})" for _, prefix, value in detectors)


_GIVEN_NAMES_BY_STYLE = {
    style: LATIN.names[style] + CYRILLIC.names[style] for style in ("female", "male")
}
_GIVEN_NAME = (
    rf"(?=\p{{Lu}})(?iu:{'|'.join(chain(*_GIVEN_NAMES_BY_STYLE.values()))}){_END}"
)
_HAN_TITLE = _regex_union(chain(*HAN_TITLES.values()))
_TITLE = rf"(?:{_regex_union(chain(*TITLES.values()))}\.?|{_regex_union(chain(*TITLES.values())).upper()}\.) "

# A capitalised word, an all-caps word, and the separator between name words: a space, initials and particles.
_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_UPPERCASE_WORD = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)?"
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ?|{_regex_union(PARTICLES)} ){{0,3}}"
_NAME_CONTINUATION = f"{_NAME_SEPARATOR}(?!{_TITLE}|{_detector_pattern(DETECTORS)})"

# Plain text allowed between two words of the same name.
NAME_GAP_PATTERN = rf"^(?:а?(?:{_NAME_SEPARATOR}|-)(?:\p{{Lu}}['’])?)?\z"

_REPEATED_WORD = rf"(?<word>{_WORD}) \k<word>{_END}"
_INVERTED_NAME = f"(?:{_UPPERCASE_WORD}|{_regex_union(LATIN.names['family'] + CYRILLIC.names['family'])}), {_GIVEN_NAME}"
_CASED_RUN = rf"(?=\p{{Lu}}[\p{{LC}}'’-]{{1,64}}+[.,]?{_NAME_SEPARATOR}\p{{Lu}})" + _regex_union(
    [
        rf"(?:{_TITLE}){{1,3}}(?:\p{{Lu}}\. ){{0,2}}{_WORD}(?:{_NAME_CONTINUATION}{_WORD}){{0,2}}",
        f"(?:{_TITLE}){{1,3}}(?:{_GIVEN_NAME}{_NAME_SEPARATOR})?{_UPPERCASE_WORD}",
        _INVERTED_NAME,
        f"(?!{_REPEATED_WORD}){_WORD}(?:{_NAME_CONTINUATION}{_WORD}){{1,3}}",
        f"(?:{_GIVEN_NAME}{_NAME_CONTINUATION}){{1,2}}(?:{_UPPERCASE_WORD}|{_WORD})",
    ]
)

_HAN_FAMILY = f"[{''.join(HAN.names['family'])}]"
_HAN_GIVEN = {
    style: "".join(HAN.names[style] + HAN.endings[style])
    for style in _GIVEN_NAMES_BY_STYLE
}
_HAN_NAME = rf"(?=[一-鿿]){_HAN_FAMILY}" + _regex_union(
    [
        rf"\p{{IsHan}}{{0,2}}?{_HAN_TITLE}",
        f"[{''.join([*HAN.sounds, *_HAN_GIVEN.values()])}]{{2}}",
    ]
)

_MENTION = f"{_START}(?:{_detector_pattern(DETECTORS)}|(?=[0-9+(]){_detector_pattern(NUMBER_DETECTORS)}|{_CASED_RUN}|{_HAN_NAME}){_END}"

# Individual name words. The feminine suffix is excluded from the match so that a couple still shares a family name.
_CASED_WORD = (
    rf"{_START}(?!{_TITLE})(?:\p{{LC}}+[ое]в(?=а{_END})|\p{{LC}}{{2,}}+{_END})"
)
_CAPITALISED_WORD = rf"(?=\p{{Lu}}){_CASED_WORD}"
_HAN_NAME_WORD = (
    rf"^\p{{IsHan}}|(?<=^.)(?!{_HAN_TITLE}$)\p{{IsHan}}+?(?={_HAN_TITLE}?$)"
)
_LOOSE_HAN_WORD = rf"{_HAN_FAMILY}(?!{_HAN_FAMILY})(?=\p{{IsHan}}{{2}})|(?<={_HAN_FAMILY})\G\p{{IsHan}}{{2}}"


def has_entity(text: Column) -> Column:
    """Return whether the text contains PII or a candidate name; false for null."""
    return coalesce(text.rlike(_MENTION), lit(False))


def stem_of(word: Column) -> Column:
    """Lowercase a name word and strip its grammatical case ending."""
    return regexp_replace(lower(word), CASE_ENDING, "")


def is_given_name(
    word: Column, styles: Iterable[str] = _GIVEN_NAMES_BY_STYLE
) -> Column:
    """Return whether a word is a known given name, ignoring capitalisation and inflection."""
    return stem_of(word).isin(
        [
            re.sub(CASE_ENDING, "", name.lower())
            for style in styles
            for name in _GIVEN_NAMES_BY_STYLE[style]
        ]
    )


def _make_part(
    surface: Column, kind: Column | str | None = None, style: Column | None = None
) -> Column:
    kind, style = (lit(value).cast("string") for value in (kind, style))
    return struct(kind.alias("kind"), surface.alias("surface"), style.alias("style"))


def _split_on_matches(
    text: Column, pattern: str, parse_match: Callable[[Column], Column]
) -> Column:
    """Split text into the parts of each `pattern` match and the plain text between matches, dropping empty parts."""

    def concat_gap_and_match(gap: Column, match: Column) -> Column:
        return concat(
            array(_make_part(gap)),
            when(match.isNull(), array()).otherwise(parse_match(match)),
        )

    parts = flatten(
        zip_with(
            split(text, pattern, -1),
            regexp_extract_all(text, lit(pattern), 0),
            concat_gap_and_match,
        )
    )
    return F.filter(parts, lambda part: part.surface != "")


def _name_parts(mention: Column) -> Column:
    """Split a name mention into parts, inferring each word's style from its position, known given names or the title.

    Titled names, "family, given" names and Chinese names are unambiguous. All other words are marked as candidates.
    """

    def has_title(style: str) -> Column:
        return mention.rlike(
            rf"^(?iu:{_regex_union(TITLES[style])})\.? |{_regex_union(HAN_TITLES[style])}$"
        )

    def classify_word(word: Column) -> Column:
        family_name = when(mention.contains(","), substring_index(mention, ",", 1))
        family_name = family_name.when(word.rlike(HAN.letter), left(mention, lit(1)))
        style = (
            when(
                family_name.otherwise(substring_index(mention, " ", -1)).contains(word),
                "family",
            )
            .when(is_given_name(word, ["female"]), "female")
            .when(is_given_name(word, ["male"]) | has_title("male"), "male")
            .when(
                has_title("female") | word.rlike(f"(?iu)[aая{_HAN_GIVEN['female']}]$"),
                "female",
            )
            .otherwise("male")
        )
        is_unambiguous = mention.rlike(rf"^{_TITLE}|,|\p{{IsHan}}")
        return array(
            _make_part(word, when(is_unambiguous, "name").otherwise("word"), style)
        )

    return _split_on_matches(
        mention, f"{_CAPITALISED_WORD}|{_HAN_NAME_WORD}", classify_word
    )


def _mention_parts(mention: Column) -> Column:
    def apply_detector(kind: str, prefix: str, value: str) -> Column:
        pattern = f"^({prefix})({value})$"
        parts = array(
            _make_part(regexp_extract(mention, pattern, 1)),
            _make_part(regexp_extract(mention, pattern, 2), kind),
        )
        return when(mention.rlike(pattern), parts)

    detections = [
        apply_detector(*detector) for detector in DETECTORS + NUMBER_DETECTORS
    ]
    return coalesce(*detections, _name_parts(mention))


def split_text_parts(text: Column) -> Column:
    """Split text into an ordered array of entity and plain-text parts."""
    return _split_on_matches(text, _MENTION, _mention_parts)


def has_lowercase_name(parts: Column, stems: Column) -> Column:
    """Return whether at least two of the `stems` also appear in lowercase in the text of `parts`."""
    words = regexp_extract_all(
        array_join(parts.surface, ""), lit(rf"{_START}\p{{Ll}}{{2,}}"), 0
    )
    return size(array_intersect(transform(array_distinct(words), stem_of), stems)) > 1


def with_candidate_words(parts: Column, any_case: Column) -> Column:
    """Mark capitalised words in the plain-text `parts` as name candidates, or all words if `any_case` is true."""

    def mark_candidates(word_pattern: str) -> Column:
        def split_part(part: Column) -> Column:
            words = _split_on_matches(
                part.surface,
                f"{word_pattern}|{_LOOSE_HAN_WORD}",
                lambda word: array(_make_part(word, "word")),
            )
            return when(part.kind.isNull(), words).otherwise(array(part))

        return flatten(transform(parts, split_part))

    return when(any_case, mark_candidates(_CASED_WORD)).otherwise(
        mark_candidates(_CAPITALISED_WORD)
    )
