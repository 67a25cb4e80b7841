"""Personal name data by script: common names, inflection rules and components for generating synthetic names."""

import unicodedata
from functools import cache
from typing import NamedTuple

# Name part types. GIVEN is a given name whose gender cannot be inferred from context.
FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"


class Script(NamedTuple):
    """A script's common given names by gender, plus the letters and gendered endings used for synthetic names."""

    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    surname_endings: dict[str, list[str]]
    consonants: str
    vowels: str


def _by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {FEMALE: female.split(), MALE: male.split()}


# Given names that are also common words, such as Will or Rose, are excluded.
SCRIPTS = {
    "LATIN": Script(
        _by_gender(
            """alice amelia anna barbara camille carmen charlotte chloé claire claudia elizabeth emily emma hannah
            isabel jane jennifer jessica julia karen katharina laura linda lisa lucía margaret maria maría marie mary
            monika nathalie olivia patricia sabine sarah sofía sophie susan ursula""",
            """alejandro andreas andrew antonio carlos charles christopher daniel david françois george hans jacques
            james javier john josé joseph juan jürgen klaus louis luis manuel matthew michael miguel nicolas pablo
            paul peter philippe pierre richard robert stefan steven thomas william wolfgang""",
        ),
        _by_gender("a ia ina ella ette", "o us an ert ian"),
        _by_gender("son er ton ley mann ard", "son er ton ley mann ard"),
        "bdfghklmnprstvw",
        "aeiou",
    ),
    "CYRILLIC": Script(
        _by_gender(
            "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "александр алексей андрей владимир дмитрий евгений иван максим михаил николай павел сергей",
        ),
        _by_gender("ина ана ия", "ий ан ислав"),
        _by_gender("ова ева ина ская", "ов ев ин ский"),
        "бвгдзклмнпрст",
        "аеиоу",
    ),
    "GREEK": Script(
        _by_gender(
            "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
            "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        ),
        _by_gender("ία ίνα ούλα", "ίος άκης έας"),
        _by_gender("οπούλου άκη ίδου", "όπουλος άκης ίδης"),
        "βγδθκλμνπρτ",
        "αειο",
    ),
}
GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in script.given_names.items()
    for name in names
}

# Honorifics, mapped to the gender they imply for the given name that follows.
TITLES = {
    **dict.fromkeys(
        [
            "Mrs",
            "Ms",
            "Miss",
            "Frau",
            "Mme",
            "Madame",
            "Sra",
            "Señora",
            "Госпожа",
            "Κυρία",
        ],
        FEMALE,
    ),
    **dict.fromkeys(
        ["Mr", "Sir", "Herr", "Monsieur", "Sr", "Señor", "Господин", "Κύριος"], MALE
    ),
    **dict.fromkeys(["Dr", "Prof"], GIVEN),
}

# Inflected case endings of Russian and Greek names, keyed by nominative ending.
CASE_ENDINGS = {
    "": "а у ом ым е",
    "й": "я ю ем е",
    "ий": "ого ому им ом",
    "а": "ы и е у ой",
    "я": "и ю ей",
    "ая": "ой ую",
    "ος": "ου ο ε",
    "ης": "η",
    "ας": "α",
}
# Final letters that suggest a given name is female.
FEMININE_ENDINGS = ("a", "а", "я", "α", "ά", "η", "ή")

_INFLECTIONS = [
    (inflected, base)
    for base, endings in CASE_ENDINGS.items()
    for inflected in endings.split()
]
_LETTERS_PER_PAGE = 256


def detect_script(name: str) -> Script | None:
    """Return the script of a name's first letter, or None if it is not in `SCRIPTS`."""
    return SCRIPTS.get(_script_name(name[0]))


def same_script_letters(letter: str) -> str:
    """Return lowercase or caseless letters of the same script, using nearby code points if it is not in `SCRIPTS`."""
    if script := detect_script(letter):
        return script.consonants + script.vowels
    letter = letter.lower()[0]
    return (
        _letters_of_page(ord(letter) // _LETTERS_PER_PAGE, _script_name(letter))
        or letter
    )


def base_forms(word: str) -> list[str]:
    """Return the candidate nominative forms of a lowercase word, followed by the word itself."""
    if word.isascii() or word in GIVEN_NAMES:
        return [word]
    return [
        *(
            word.removesuffix(ending) + base
            for ending, base in _INFLECTIONS
            if word[2:].endswith(ending)
        ),
        word,
    ]


def _script_name(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


@cache
def _letters_of_page(page: int, script: str) -> str:
    chars = map(chr, range(page * _LETTERS_PER_PAGE, (page + 1) * _LETTERS_PER_PAGE))
    letters = (
        char for char in chars if char.isalpha() and char.upper().lower() == char
    )
    return "".join(letter for letter in letters if _script_name(letter) == script)
