"""Reference data for detecting person names and generating pseudonyms, by Unicode script."""

from dataclasses import dataclass


@dataclass(frozen=True)
class GivenNames:
    """Space-separated given names of one gender: names to detect and their replacements.

    Once ``stand_ins`` is exhausted, synthetic names are generated with the suffix ``ending``.
    """

    known: str
    stand_ins: str
    ending: str


@dataclass(frozen=True)
class Script:
    """A Unicode script with its letters, given names and gendered surname suffixes."""

    name: str
    consonants: str
    vowels: str
    female: GivenNames
    male: GivenNames
    surname_endings: str = ""


# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Г-жа",
    "male": "Mr Sir Herr Monsieur Sr Señor Г-н",
    "unknown": "Mx Dr Prof",
}
# Conjunctions between two people's names, and particles within a single name.
CONJUNCTIONS = "and or & und oder et y и"
PARTICLES = "al bin da de del der di la van von"
# Stop words that often start a sentence but are never names, even if a small corpus can't show it.
FUNCTION_WORDS = (
    "the this that these those and but or if when in on at of for from with as by it its we you "
    "they she his her our your is are was were please der die das und les une et los las"
)

# Common given names that aren't also ordinary words.
SCRIPTS = (
    Script(
        "Latin",
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female=GivenNames(
            "Alice Anna Barbara Carmen Catherine Claudia Elizabeth Emily Emma Isabel Jane Jennifer "
            "Jessica Julia Laura Linda Margaret Maria María Marie Mary Patricia Sarah Sophie Susan",
            "Abigail Agnes Beatrice Bianca Camille Cecilia Daniela Edith Eleanor Fiona Gloria "
            "Greta Harriet Ingrid Irene Judith Lucia Lydia Miriam Nadine Paula Rosalind Sylvia "
            "Tabitha Ursula Valerie Wanda Yvonne",
            "lia",
        ),
        male=GivenNames(
            "Andrew Antonio Bob Carlos Charles Christopher Daniel David François George Hans James "
            "John José Joseph Juan Klaus Matthew Michael Paul Peter Richard Robert Thomas William",
            "Adrian Albert Bernard Bruno Cedric Conrad Dominic Edgar Felix Gilbert Gregory Harold "
            "Hugo Isaac Jerome Julius Leonard Marcus Nathan Norbert Oliver Patrick Quentin Rupert "
            "Samuel Tobias Vincent Walter",
            "bert",
        ),
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female=GivenNames(
            "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "Алина Валентина Галина Дарья Жанна Зоя Ксения Лариса Нина Полина Тамара",
            "лина",
        ),
        male=GivenNames(
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
            "Антон Борис Вадим Глеб Денис Егор Кирилл Леонид Олег Степан Фёдор",
            "слав",
        ),
        surname_endings="ов ова ев ева ин ина ский ская",
    ),
    Script(
        "Greek",
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        female=GivenNames(
            "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία",
            "Αντιγόνη Δέσποινα Ευγενία Θεοδώρα Ιωάννα Καλλιόπη Χριστίνα",
            "νία",
        ),
        male=GivenNames(
            "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
            "Ανδρέας Βασίλης Θανάσης Μανώλης Παύλος Σπύρος Στέφανος",
            "νός",
        ),
        surname_endings="όπουλος οπούλου ίδης ίδου άκης άκη",
    ),
)
