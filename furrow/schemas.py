"""Schemas and keys for every table that the jobs read or publish."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PAIR_KEY = ("district", "commodity")
SERIES_KEY = ("district", "apmc_name", "commodity")
OBSERVATION_KEY = ("obs_date", *SERIES_KEY)
# The ingest's ledger lookup key. It omits the market yard: any one yard marks the pair as collected for the day.
COLLECTION_KEY = ("obs_date", *PAIR_KEY)

MEASURES = (
    "arrival_quantity_qtl",
    "min_price_rs_qtl",
    "max_price_rs_qtl",
    "modal_price_rs_qtl",
)
WEATHER = ("temperature", "humidity", "rainfall")
SOIL_VALUES = ("n", "p", "k", "ph")


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return the named fields of a schema as a name-to-type mapping for :func:`struct`."""
    return {name: schema[name].dataType for name in names}


MARKET_OBS = struct(
    batch_id=TEXT,
    obs_date=TEXT,
    district=TEXT,
    apmc_name=TEXT,
    commodity=TEXT,
    arrival_quantity_qtl=LONG,
    min_price_rs_qtl=LONG,
    max_price_rs_qtl=LONG,
    modal_price_rs_qtl=LONG,
    temperature=DOUBLE,
    humidity=DOUBLE,
    rainfall=DOUBLE,
)

LEGACY_OBS = struct(
    batch_id=TEXT,
    obs_date=TEXT,
    district=TEXT,
    apmc_name=TEXT,
    commodity=TEXT,
    modal_price_rs_qtl=TEXT,
    arrival_quantity_qtl=TEXT,
    temperature_c=DOUBLE,
    humidity_pct=DOUBLE,
    rainfall_mm=DOUBLE,
)

# Raw batch schemas for the two ingest versions. The batch id is stored in the batch's directory name.
QUOTED_BATCH = struct(
    **select_fields(MARKET_OBS, *MARKET_OBS.names[1:]), is_fallback=BOOLEAN
)
SCRAPED_BATCH = struct(
    **select_fields(LEGACY_OBS, *LEGACY_OBS.names[1:]), is_fallback=BOOLEAN
)

EXTRACTION_LOG = struct(date_scraped=TEXT, district=TEXT, apmc=TEXT, commodity=TEXT)

MARKET_QUOTES = struct(
    quote_id=LONG,
    received_at=TIMESTAMP,
    quote_date=DATE,
    district=TEXT,
    apmc_name=TEXT,
    commodity=TEXT,
    arrival_quantity_qtl=LONG,
    min_price_rs_qtl=LONG,
    max_price_rs_qtl=LONG,
    modal_price_rs_qtl=LONG,
)

WEATHER_RESPONSES = struct(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    district=TEXT,
    feed=TEXT,
    status_code=INT,
    payload=TEXT,
)

PORTAL_PAGES = struct(
    capture_id=LONG, captured_at=TIMESTAMP, district=TEXT, commodity=TEXT, html=TEXT
)

SOIL_LOOKUP = struct(
    district=TEXT,
    soil_type=TEXT,
    n=LONG,
    p=LONG,
    k=LONG,
    ph=DOUBLE,
    nutrient_balance=TEXT,
)

CROP_METADATA = struct(
    commodity=TEXT,
    season=TEXT,
    water_requirement=TEXT,
    typical_costs_rs_per_ha=LONG,
    average_yield_tons_per_ha=DOUBLE,
    export_potential=TEXT,
)

TARGET_DISTRICTS = struct(district=TEXT, state_name=TEXT)

TARGET_COMMODITIES = struct(commodity=TEXT)

# The 32 columns of the ML-ready dataset. Downstream consumers depend on these names and this order.
DATASET = struct(
    N=LONG,
    P=LONG,
    K=LONG,
    temperature=DOUBLE,
    humidity=DOUBLE,
    ph=DOUBLE,
    rainfall=DOUBLE,
    Commodity=TEXT,
    Season=TEXT,
    District=TEXT,
    APMC_Name=TEXT,
    Date=TEXT,
    Soil_Type=TEXT,
    Water_Requirement=TEXT,
    Modal_Price_Rs_Qtl=LONG,
    Min_Price_Rs_Qtl=LONG,
    Max_Price_Rs_Qtl=LONG,
    Arrival_Quantity_Qtl=LONG,
    Typical_Costs_Rs_per_Ha=LONG,
    Export_Potential=TEXT,
    Average_Yield_Tons_per_Ha=DOUBLE,
    NPK_Ratio=DOUBLE,
    Temp_Humidity_Index=DOUBLE,
    Rainfall_pH_Interaction=DOUBLE,
    Price_to_Cost_Ratio=DOUBLE,
    Nutrient_Balance=TEXT,
    Soil_Type_Encoded=DOUBLE,
    Water_Requirement_Encoded=DOUBLE,
    Season_Encoded=DOUBLE,
    Export_Potential_Encoded=DOUBLE,
    District_Encoded=DOUBLE,
    Commodity_Encoded=DOUBLE,
)

BATCHED_DATASET = StructType([StructField("batch_id", TEXT), *DATASET.fields])
