"""League-wide default values, used when no source provides a market figure."""

DEFAULT_CAPACITY = 25_000
DEFAULT_POPULATION = 1_000_000
DEFAULT_TICKET_PRICE = 55.0
