"""Additional analytics on the report data: campaigns, trends, journeys and funnel stages."""
