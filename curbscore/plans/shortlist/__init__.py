"""The demand pipeline: select a shortlist of cities, score and rank it, and publish the results."""
