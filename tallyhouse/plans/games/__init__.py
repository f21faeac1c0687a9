"""Video game market analysis: sales catalogue cleaning and score, platform and genre reports."""
