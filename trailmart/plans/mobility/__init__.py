"""User mobility analysis: trajectories, stays, home cities, routes and impossible travel."""
