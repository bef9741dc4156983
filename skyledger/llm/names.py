"""Known personal names by script and gender, and the components used to generate synthetic names."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for a writing system. Synthetic names alternate consonants and vowels and end in a gendered suffix."""

    female: str
    male: str
    consonants: str
    vowels: str
    given_endings: dict[str, str]
    family_endings: dict[str, str]


# Common given names, plus the letters and suffixes for synthetic names, keyed by Unicode script name.
SCRIPTS = {
    "Latin": Script(
        female="Aisha Alice Amanda Amélie Anna Barbara Camille Carmen Catherine Chloé Claudia Elena Elizabeth Emily "
        "Emma Fatima Françoise Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía "
        "Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula",
        male="Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans "
        "Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Lukas Luis Manuel Matthew Michael Michel "
        "Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        given_endings={"female": "ina", "male": "ald", "unknown": "en"},
        family_endings={"female": "er", "male": "er", "unknown": "er"},
    ),
    "Cyrillic": Script(
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Дмитрий Иван Игорь Михаил Николай Павел Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given_endings={"female": "ина", "male": "ий", "unknown": "я"},
        family_endings={"female": "ова", "male": "ов", "unknown": "енко"},
    ),
    "Greek": Script(
        female="Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κωνσταντίνα Μαρία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζκλμνπρτφχ",
        vowels="αειο",
        given_endings={"female": "ίνα", "male": "ίνος", "unknown": "ί"},
        family_endings={"female": "ίδου", "male": "ίδης", "unknown": "όγλου"},
    ),
}

# Honorifics, keyed by the gender they imply. Any capitalised word that follows one is treated as a name.
TITLES = {
    "female": "Mrs Ms Miss Mme Mlle Madame Frau Sra Srta Señora",
    "male": "Mr Monsieur Herr Herrn Sr Señor",
    "unknown": "Dr Prof Mx",
}
