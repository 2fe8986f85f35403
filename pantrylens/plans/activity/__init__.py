"""Jobs on the site's event log: daily metrics, sessions, journeys, popular recipes and audience."""
