"""Record kinds of a bibliography dump."""

# The seven record kinds that count as publications.
PUBLICATION_KINDS = (
    "article",
    "inproceedings",
    "proceedings",
    "book",
    "incollection",
    "phdthesis",
    "mastersthesis",
)

# Kinds whose contributors are their editors; every other kind uses its authors.
EDITOR_KINDS = ("book", "proceedings")

# All top-level record kinds a dump may hold: the publications plus home pages
# (www), person records and research artifacts (data).
RECORD_KINDS = PUBLICATION_KINDS + ("www", "person", "data")
