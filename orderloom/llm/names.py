"""Per-script reference data for detecting personal names without a title and for generating synthetic names."""

from dataclasses import dataclass

# Honorifics by implied gender. TITLES precede a name; HAN_TITLES follow a Chinese name.
TITLES = {
    "female": "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа".split(),
    "male": "Mr Sir Monsieur Herr Señor Sr Господин".split(),
    None: "Dr Prof".split(),
}
HAN_TITLES = {"female": ["小姐", "女士", "太太"], "male": ["先生"]}

# Lowercase particles that may appear between the words of a name.
PARTICLES = "van von der den de da di del bin".split()

# Common words that are also given names or family names.
AMBIGUOUS_GIVEN_NAMES = "bill carol dawn drew frank grace hope jack joy mark max pat ray rose sue will".split()
AMBIGUOUS_FAMILY_NAMES = (
    "baker bell black brown bush cook day fox green hill hunter king long miller page petit price rice stone swift"
    " white wood young"
).split()

# Words that often start a sentence or are capitalised for other reasons. Never treated as a name without a title.
FUNCTION_WORDS = (
    "about after all also an and are as ask at before but by call can contact dear did do does for from good great had"
    " happy has have he hello her here hi his how however if in is it its let meet my no not now of on or our please"
    " see she since so some tell thank thanks that the their then there these they this those to today was we were"
    " what when where which while who why with yes yesterday you your"
    " das der die ein eine für im mit und le la les un une et el los las una con por"
    " monday tuesday wednesday thursday friday saturday sunday"
    " january february march april may june july august september october november december"
).split()

# Words indicating that a capitalised phrase names a location, organisation or work rather than a person.
NON_PERSON_WORDS = (
    "new north south east west central upper lower united republic kingdom states state county city island islands"
    " san santa saint los las fort port mount lake river sea ocean bay valley street avenue road square bridge airport"
    " station university college school institute hospital museum library church bank company corporation inc ltd gmbh"
    " group foundation association union council committee commission ministry department office court party club"
    " national international european american world press times news journal act license licence commons rights"
).split()

# Regex for the case endings of Russian names, and a mapping from soft-stem endings to their hard-stem equivalents.
CASE_ENDING = "(?<=[а-яё]{3})(?:ом|ем|ым|ой|(?<=[иь])ей|[аяуюеыий])$"
HARD_ENDINGS = {"я": "а", "ю": "у", "и": "ы", "ем": "ом", "ей": "ой", "й": ""}


@dataclass(frozen=True)
class Script:
    """Name data for one writing system.

    `names` and `endings` are keyed by name type: female, male or family. A generated syllable takes one character
    from each string in `sounds`. Names matching `irregular` are detected but never used as replacements, because
    they cannot be inflected with the regular case endings.
    """

    letter: str
    names: dict[str, list[str]]
    sounds: tuple[str, ...]
    syllables: int
    endings: dict[str, list[str]]
    irregular: str = "(?!)"


LATIN = Script(
    letter=r"\p{IsLatin}",
    names={
        "female": (
            "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer"
            " Jessica Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Sarah Sophie Susan"
        ).split(),
        "male": (
            "Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph Juan"
            " Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
        ).split(),
        "family": (
            "Bernard Brown Davis Dubois Durand Fischer García Gómez Johnson Jones López Martínez Meyer Miller Moreau"
            " Müller Pérez Petit Schmidt Schneider Smith Taylor Weber Williams Wilson"
        ).split(),
    },
    sounds=("bdfghklmnprstvz", "aeiou"),
    syllables=2,
    endings={
        "female": ["na", "lia", "ssa"],
        "male": ["rik", "mir", "don"],
        "family": ["son", "mann", "rez"],
    },
)
CYRILLIC = Script(
    letter=r"\p{IsCyrillic}",
    names={
        "female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        "family": "Волков Иванов Козлов Кузнецов Лебедев Морозов Петров Попов Смирнов Соколов".split(),
    },
    sounds=("бвгдзклмнпрст", "аеиоу"),
    syllables=2,
    endings={
        "female": ["на", "мила", "слава"],
        "male": ["мир", "слав", "дан"],
        "family": ["нов", "рев", "ков"],
    },
    irregular="(я|й|га|ел)$",
)
HAN = Script(
    letter=r"\p{IsHan}",
    names={
        "female": "淑芬 淑惠 美玲 雅婷 美惠 麗華 怡君 淑娟".split(),
        "male": "家豪 志明 俊傑 建宏 俊宏 志豪 志偉 文雄".split(),
        "family": list(
            "陳林黃張李王吳劉蔡楊許鄭謝郭洪曾邱廖賴周徐蘇葉莊呂江何蕭羅高陈黄张吴刘杨赵孙"
        ),
    },
    sounds=("安宇子文思嘉心永明佳家宜品柏冠承詠彥庭育",),
    syllables=1,
    endings={
        "female": list("芬惠玲婷娟雯萱"),
        "male": list("豪傑宏偉雄翔廷"),
        "family": list("陽馬官方孫侯"),
    },
)
SCRIPTS = (HAN, CYRILLIC, LATIN)
