"""Dashboard sheets and market reports over the warehouse and the quote feed."""
