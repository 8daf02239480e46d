"""A hand-checkable set of listing tables (made up for the tests)."""

from datetime import datetime

from rentgauge import schemas
from rentgauge.sources.tables import ListingTables

T0 = datetime(2026, 1, 1)

ROWS = {
    "property": [
        (1, "Alder Court", "1 Elm St", 75252, "1000-1500", T0),
        (2, "Birch Flats", "2 Oak St", 75080, "500-800", T0),
        (3, "Cedar Park", "3 Ash St", 75082, "0-0", T0),
        (4, "Dune View", None, 75074, "2000-3000", T0),
        (5, "Elder Row", "5 Fir St", 99999, "100-200", T0),
    ],
    "amenity": [(10, "Pool", None), (20, "Gym", None), (30, "Sauna", None)],
    "property_amenity_map": [(10, 1), (10, 1), (20, 1), (10, 2), (30, 2), (10, 3), (20, 3), (30, 5)],
    "expenses": [("50-100", 1, "parking"), ("50-100", 1, "parking"), ("0-200", 2, "pet"),
                 ("10-20", 3, "trash"), ("5-5", 5, "trash")],
    "review": [
        (1, 1, "Great pool. Nice staff. Quiet area.", 5, T0),
        (2, 1, "Terrible parking.", 1, T0),
        (3, 2, "It is an apartment.", 3, T0),
        (4, 2, "", 1, T0),
        (5, 5, "Great.", 5, T0),
    ],
    "school": [(1, "North", 400, 8), (2, "South", 800, 8), (3, "East", 200, 4), (4, "West", None, 6)],
    "property_school": [(1, 1), (1, 2), (2, 3), (3, 3), (3, 4), (3, 99), (5, 1)],
    "lexicon": [("great", 2), ("nice", 1), ("terrible", -2)],
}


def golden_tables(spark) -> ListingTables:
    frames = {name: spark.createDataFrame(rows, schemas.nullable(schemas.TABLES[name]))
              for name, rows in ROWS.items()}
    return ListingTables.from_frames(spark, frames)
