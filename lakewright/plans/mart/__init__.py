"""Sales data mart built on orders: tables, a view and reports for sales teams."""
