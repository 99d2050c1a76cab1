"""DataFrame-to-DataFrame operators. Where possible, they split or pre-aggregate hot keys to mitigate data skew."""
