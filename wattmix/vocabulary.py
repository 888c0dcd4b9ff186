"""Portuguese labels used in the grid data. Matching is case-, whitespace- and accent-sensitive."""

HYDRO = "Hidráulica"
WIND = "Eólica"
SOLAR = "Solar"
BIOMASS = "Biomassa"
NUCLEAR = "Nuclear"
THERMAL = "Termelétrica"

RENEWABLE = "Renovável"
NEW_RENEWABLES = "Novas renováveis"
OTHER = "Outro"

# (source, source type, source group) rows for callers without their own taxonomy table.
DEFAULT_TAXONOMY = (
    (HYDRO, RENEWABLE, "Hídrica"),
    (WIND, RENEWABLE, NEW_RENEWABLES),
    (SOLAR, RENEWABLE, NEW_RENEWABLES),
    (BIOMASS, RENEWABLE, "Biomassa"),
    (NUCLEAR, "Baixo carbono", "Nuclear"),
    (THERMAL, "Não renovável", "Fóssil"),
)

# Chart labels for January to December.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)

# Default year range for jobs (inclusive).
FIRST_YEAR = 2015
LAST_YEAR = 2024

# Maps the grid operator's plant types to energy sources.
DEFAULT_PLANT_TYPES = (
    ("USINA HÍDRICA", HYDRO),
    ("PARQUE EÓLICO", WIND),
    ("CENTRAL SOLAR", SOLAR),
    ("TÉRMICA A GÁS", THERMAL),
    ("TERMONUCLEAR", NUCLEAR),
    ("TÉRMICA A BIOMASSA", BIOMASS),
    ("PEQUENA HÍDRICA", HYDRO),
    ("CONJUNTO EÓLICO", WIND),
    ("CONJUNTO SOLAR", SOLAR),
    ("TÉRMICA A ÓLEO", THERMAL),
    ("TÉRMICA A BIOGÁS", BIOMASS),
)
