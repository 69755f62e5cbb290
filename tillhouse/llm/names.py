"""Word lists and alphabets for detecting person and street names and generating synthetic replacements."""

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice amelia anna barbara camille carmen catherine charlotte chloé claudia dolores elena elizabeth emily "
        "emma fatima francesca gabriela helga isabel jane jennifer jessica julia karen katharina laura linda lucía "
        "margaret maria marie mary monika nathalie olivia patricia priya sarah sofia sophie susan ursula yuki"
    ),
    ("latin", "male"): (
        "ahmed alejandro andrew antonio carlos charles christopher daniel david diego françois george giovanni hans "
        "hiroshi jacques james javier john josé joseph juan jürgen klaus luis marco matthew michael miguel mohammed "
        "nicolas pablo paul pedro peter philippe pierre rahul richard robert stefan thomas william wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "анастасия анна екатерина елена ирина людмила мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван игорь максим михаил николай павел сергей",
    (
        "greek",
        "female",
    ): "αικατερίνη αναστασία βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "αλέξανδρος γεώργιος γιάννης δημήτριος κωνσταντίνος νικόλαος παναγιώτης χρήστος",
}

# Honorifics that precede a name, with or without a full stop.
TITLES = tuple(
    "Mr Mrs Ms Dr Prof Herr Herrn Frau Monsieur Madame Mme Señor Señora Sra".split()
)

# Phrases that introduce a name, matched case-insensitively.
INTRODUCTIONS = (
    *("my name is", "full name:", "first name:", "last name:", "surname:"),
    *(
        "mein name ist",
        "ich heiße",
        "je m'appelle",
        "me llamo",
        "mi nombre es",
        "меня зовут",
    ),
)

# Name particles, which are left unchanged.
PARTICLES = tuple("al bin da de del den der di dos du la le van von".split())

# Street suffixes used in English addresses.
STREET_TYPES = tuple("Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split())

# Surname and patronymic suffixes that indicate gender.
GENDERED_ENDINGS = (
    *("ski", "ska", "ová", "dóttir"),
    *(
        "ов",
        "ова",
        "ев",
        "ева",
        "ин",
        "ина",
        "ский",
        "ская",
        "ович",
        "овна",
        "евич",
        "евна",
    ),
    *("ος", "ης", "ας", "ου"),
)

# A synthetic word samples each character from the same alphabet as the original: digits, or a script's vowels or
# consonants. The second string of each pair lists characters that belong to the alphabet but are never sampled.
ALPHABETS = (
    ("0123456789", ""),
    ("aeiou", "yàáâãäåæèéêëìíîïòóôõöøùúûüýÿąęěőůű"),
    ("bcdfghjklmnprstvwz", "qxßçñćčďłńňřśšťźżž"),
    ("аеиоуя", "ёыэюєії"),
    ("бвгджзклмнпрстфхчш", "йцщъь"),
    ("αεηιοω", "υάέήίόύώϊϋ"),
    ("βγδζθκλμνπρτφχ", "ξσςψ"),
)
