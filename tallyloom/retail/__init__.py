"""Restaurant sales analytics: purchases, loyalty points, baskets, and customer and demand models.

``sales`` has one row per item purchased, so duplicate rows represent additional items. Unless noted
otherwise, sales with a null customer id are grouped as a single customer.
"""
