"""Jobs that evaluate the model against observed ride counts or fit its parameters from data.

Spark aggregates the data into a fixed number of sums; only the final solve runs on the driver.
"""
