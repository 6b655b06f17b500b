"""The three published marts, their build jobs and the daily refresh."""
