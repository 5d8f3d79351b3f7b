"""Name lists used to detect person names and generate surrogates for them."""

LATIN = "latin"
CYRILLIC = "cyrillic"
GREEK = "greek"
FEMALE, MALE = "female", "male"

# Common given names by script and gender. Unisex names and names that are also common words are excluded.
GIVEN_NAMES = {
    (
        LATIN,
        FEMALE,
    ): """
        Alice Amanda Amina Anna Barbara Birgit Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Francesca Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa
        Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Rachel Sabine Sandra Sarah
        Sofia Sophie Susan Tigist Ursula
    """.split(),
    (
        LATIN,
        MALE,
    ): """
        Abebe Ahmed Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Diego Edward
        François George Giuseppe Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Marco
        Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Piotr Rahul Richard Robert Stefan
        Steven Thomas William Wolfgang
    """.split(),
    (
        CYRILLIC,
        FEMALE,
    ): """
        Анастасия Анна Галина Дарья Екатерина Елена Ирина Людмила Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """.split(),
    (
        CYRILLIC,
        MALE,
    ): """
        Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Сергей
    """.split(),
    (
        GREEK,
        FEMALE,
    ): "Αγγελική Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία Χριστίνα".split(),
    (
        GREEK,
        MALE,
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora г-н г-жа κύριος κυρία".split()

# Lowercase particles that can precede a surname.
PARTICLES = (
    "al bin bint da de del della den der di dos du ibn la le ter van von".split()
)

# Synthetic surnames are built from a stem, one or more middle syllables and an ending.
SURNAME_STEMS = {
    LATIN: "ash bald brand carl dal fair gar hart kend lind mar nor pemb rad stan wald".split(),
    CYRILLIC: "бел вол гор дуб зим кар лес мед нос пол руб сок тих фед хол чер".split(),
    GREEK: "βασ γαλ δημ ζαφ θεοδ καλ λαμπ μακρ νικ παπ ρουσ σταμ τσακ φωτ χατζ ψαρ".split(),
}
SURNAME_MIDDLES = {
    LATIN: "al an ar el en er il in ing ol on or".split(),
    CYRILLIC: "ан ар аш ен ик ил ин ич он ор ун уш".split(),
    GREEK: "αλ αν αρ ατ ελ ερ ικ ιν ιτ ολ ον ουρ".split(),
}
SURNAME_ENDINGS = {
    (LATIN, FEMALE): "berg by ford ley man sen son ton".split(),
    (LATIN, MALE): "berg by ford ley man sen son ton".split(),
    (CYRILLIC, FEMALE): "ова ева ина ская".split(),
    (CYRILLIC, MALE): "ов ев ин ский".split(),
    (GREEK, FEMALE): "οπούλου άκη ίδου άτου".split(),
    (GREEK, MALE): "όπουλος άκης ίδης άτος".split(),
}
