"""Live travel routes."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.incremental.users import GEOCODED_EVENT_SCHEMA, UserSummaries
from trailmart.plans.mobility.routes import continued_routes
from trailmart.plans.mobility.trails import get_city_observations

ROUTE_SCHEMA = "user_id string, travel_count bigint, travel_array array<string>, last_arrival timestamp, last_seen timestamp"


class LiveRoutes:
    """Each user's route, extended by new observations and recomputed when a late one may be out of order."""

    def __init__(self, spark: SparkSession, path: str, gazetteer: Gazetteer):
        self.path, self._gazetteer = path, gazetteer
        self._routes = UserSummaries(
            spark, path, GEOCODED_EVENT_SCHEMA, ROUTE_SCHEMA, continued_routes
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Update the routes of users with new observations."""
        self._routes.apply(batch_id, get_city_observations(events, self._gazetteer))

    def read(self) -> DataFrame:
        """Return the current routes."""
        return self._routes.read().drop("last_seen")
