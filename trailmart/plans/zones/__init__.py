"""Zone-level metrics: event counts, active users, cohorts and traffic between zones."""
