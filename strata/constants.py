"""Fixed values of the workload.

Every operator takes these as overridable defaults; they are kept together here
in the order in which the feeds and models list them.
"""

# Column names a sales CSV header must contain (any order, extra names allowed).
REQUIRED_SALES_COLUMNS = (
    "sale_date",
    "country_code",
    "city",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "currency",
)

# Conversion rates from local currency to euro; other currencies earn rate 0.
EUR_RATES = (
    ("EUR", 1.0),
    ("CZK", 0.04),
    ("PLN", 0.23),
    ("HUF", 0.0026),
)
UNKNOWN_RATE = 0.0

# The 23 countries whose indicators are requested, in request order.
COUNTRIES = (
    "CZ", "AT", "DE", "PL", "SK", "HU", "FR", "ES", "IT", "NL", "BE", "DK",
    "SE", "FI", "PT", "IE", "RO", "BG", "HR", "SI", "LT", "LV", "EE",
)

# Indicator codes requested from the indicator API and the column names they become.
INDICATORS = (
    ("NY.GDP.MKTP.CD", "gdp_usd"),
    ("NY.GDP.MKTP.KD.ZG", "gdp_growth_pct"),
    ("FP.CPI.TOTL.ZG", "inflation_pct"),
    ("SL.UEM.TOTL.ZS", "unemployment_pct"),
    ("SP.POP.TOTL", "population"),
)
INDICATOR_NAMES = tuple(name for _, name in INDICATORS)

# The 16 cities whose current weather is requested, with their countries.
WEATHER_CITIES = (
    ("Prague", "CZ"),
    ("Vienna", "AT"),
    ("Berlin", "DE"),
    ("Warsaw", "PL"),
    ("Bratislava", "SK"),
    ("Budapest", "HU"),
    ("Paris", "FR"),
    ("Madrid", "ES"),
    ("Rome", "IT"),
    ("Amsterdam", "NL"),
    ("Brussels", "BE"),
    ("Copenhagen", "DK"),
    ("Stockholm", "SE"),
    ("Helsinki", "FI"),
    ("Lisbon", "PT"),
    ("Dublin", "IE"),
)

# Cities mapped to countries by the city economic index (the weather cities without Brussels).
INDEX_CITIES = tuple(pair for pair in WEATHER_CITIES if pair[0] != "Brussels")

# Statistics datasets downloaded as wide tab-separated files, and their meaning.
STAT_DATASETS = (
    ("prc_hicp_manr", "hicp_inflation"),
    ("nama_10_gdp", "regional_gdp"),
    ("demo_pjan", "population"),
)

# Members of a timetable archive that are unpacked; any other member is ignored.
TRANSIT_MEMBERS = (
    "agency",
    "routes",
    "stops",
    "trips",
    "stop_times",
    "calendar",
    "transfers",
)

# Transit service area as (lat_min, lat_max, lon_min, lon_max), edges included.
SERVICE_AREA = (49.8, 50.3, 14.0, 14.9)

# Region boxes tested in order; the first box holding a stop names its region.
REGION_BOXES = (
    ("Prague Centre", (49.9, 50.2, 14.2, 14.7)),
    ("Prague Outer", (50.0, 50.2, 14.3, 14.6)),
)
DEFAULT_REGION = "Prague Region"

# Plausible temperature range of a weather reading, bounds included.
TEMPERATURE_RANGE = (-50.0, 50.0)

# Per-indicator plausibility rules: (rule name, indicator name, lower bound, upper bound).
INDICATOR_RULES = (
    ("gdp_negative", "gdp_usd", 0.0, None),
    ("unemployment_range", "unemployment_pct", 0.0, 50.0),
    ("population_min", "population", 1000.0, None),
)

# Not-null and unique audits of the bronze tables.
SALES_NOT_NULL = ("sale_date", "country_code", "city", "product_name", "quantity", "unit_price")
SALES_UNIQUE = ("sale_date", "city", "product_name", "_filename")
WEATHER_NOT_NULL = ("city", "timestamp", "temperature_c")
INDICATOR_NOT_NULL = ("country_code", "year", "indicator_name", "value")
INDICATOR_UNIQUE = ("country_code", "year", "indicator")
STOP_NOT_NULL = ("stop_id",)
