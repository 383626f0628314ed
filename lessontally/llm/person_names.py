"""Personal name reference data for the surrogate generator, by writing script."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """Common given names and titles, gendered surname suffixes, and letters for generating synthetic words."""

    unicode_name: str
    female: str
    male: str
    titles: str
    surname_endings: str
    consonants: str
    vowels: str


LATIN = Script(
    "Latin",
    female="""Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah
        Ingrid Isabel Jane Jennifer Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika Nathalie
        Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan Ursula""",
    male="""Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel Mohammed Paul Pedro Peter
        Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""",
    titles="Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra",
    surname_endings="ová ova ov eva ev ska ski dóttir sson",
    consonants="bcdfghklmnprstvz",
    vowels="aeiou",
)

CYRILLIC = Script(
    "Cyrillic",
    female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей Юрий",
    titles="Господин Госпожа",
    surname_endings="ова ов ева ев ина ин ская ский",
    consonants="бвгдзклмнпрстфхш",
    vowels="аеиоу",
)

GREEK = Script(
    "Greek",
    female="Αικατερίνη Αναστασία Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
    titles="Κυρία Κύριος",
    surname_endings="οπούλου όπουλος άκη άκης ίδου ίδης",
    consonants="βγδζθκλμνπρστφχ",
    vowels="αειου",
)

SCRIPTS = (LATIN, CYRILLIC, GREEK)
