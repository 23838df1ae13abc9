SELECT DISTINCT period, facility, generator, outage FROM generator_feed
