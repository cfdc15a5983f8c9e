"""Default seed data for a lake that has no category, platform or mapping tables yet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from market_lake import schemas
from market_lake.sources.tables import read_tables, create_small_dataframe

# Default keys for coins that are missing from the mapping.
UNMAPPED_CATEGORY_KEY = 8
UNMAPPED_PLATFORM_KEY = 9

# Coin categories: key, name, description.
CATEGORIES = [
    (1, "Layer 1", "Base blockchain protocols"),
    (2, "Layer 2", "Scaling and rollup solutions"),
    (3, "DeFi", "Decentralized finance protocols"),
    (4, "Stablecoin", "Price-stable assets"),
    (5, "Oracle", "Data feed and oracle protocols"),
    (6, "Exchange", "Centralized and decentralized exchange tokens"),
    (7, "Meme", "Community-driven meme tokens"),
    (8, "Other", "Uncategorized or cross-category"),
]

# Display order of the categories on the category sheet.
CATEGORY_ORDER = (
    "Other",
    "Layer 1",
    "Stablecoin",
    "Meme",
    "Exchange",
    "DeFi",
    "Oracle",
    "Layer 2",
)

# Platforms: key, name, chain family.
PLATFORMS = [
    (1, "Bitcoin", "Bitcoin"),
    (2, "Ethereum", "EVM"),
    (3, "Solana", "Solana"),
    (4, "BNB Chain", "EVM"),
    (5, "Avalanche", "EVM"),
    (6, "Cardano", "Cardano"),
    (7, "Polkadot", "Substrate"),
    (8, "Tron", "Tron"),
    (9, "Native", "Own chain"),
]

# Well-known coins: id, category key, platform key.
COIN_MAPPING = [
    ("bitcoin", 1, 1),
    ("ethereum", 1, 2),
    ("solana", 1, 3),
    ("cardano", 1, 6),
    ("avalanche-2", 1, 5),
    ("polkadot", 1, 7),
    ("tron", 1, 8),
    ("near", 1, 9),
    ("internet-computer", 1, 9),
    ("aptos", 1, 9),
    ("sui", 1, 9),
    ("algorand", 1, 9),
    ("cosmos", 1, 9),
    ("stellar", 1, 9),
    ("monero", 1, 9),
    ("matic-network", 2, 2),
    ("arbitrum", 2, 2),
    ("optimism", 2, 2),
    ("starknet", 2, 2),
    ("immutable-x", 2, 2),
    ("tether", 4, 2),
    ("usd-coin", 4, 2),
    ("dai", 4, 2),
    ("true-usd", 4, 2),
    ("binance-usd", 4, 4),
    ("uniswap", 3, 2),
    ("aave", 3, 2),
    ("curve-dao-token", 3, 2),
    ("maker", 3, 2),
    ("lido-dao", 3, 2),
    ("pancakeswap-token", 3, 4),
    ("chainlink", 5, 2),
    ("the-graph", 5, 2),
    ("binancecoin", 6, 4),
    ("crypto-com-chain", 6, 9),
    ("okb", 6, 9),
    ("kucoin-shares", 6, 9),
    ("dogecoin", 7, 9),
    ("shiba-inu", 7, 2),
    ("pepe", 7, 2),
    ("ripple", 8, 9),
    ("litecoin", 8, 9),
    ("bitcoin-cash", 8, 9),
    ("filecoin", 8, 9),
    ("hedera-hashgraph", 8, 9),
    ("vechain", 8, 9),
    ("theta-token", 8, 9),
    ("the-sandbox", 8, 2),
    ("decentraland", 8, 2),
]


@dataclass(frozen=True)
class Seeds:
    """Manually maintained reference tables used to build every Gold run."""

    categories: DataFrame
    platforms: DataFrame
    mapping: DataFrame


def create_default_seeds(spark: SparkSession) -> Seeds:
    return Seeds(
        categories=create_small_dataframe(spark, CATEGORIES, schemas.DIM_CATEGORY),
        platforms=create_small_dataframe(spark, PLATFORMS, schemas.DIM_PLATFORM),
        mapping=create_small_dataframe(spark, COIN_MAPPING, schemas.COIN_MAPPING),
    )


def read_seeds(spark: SparkSession, folder: str) -> Seeds:
    return Seeds(
        *read_tables(spark, folder, "dim_category", "dim_platform", "coin_mapping")
    )
