"""Writers: partitioned CSV report trees and versioned result tables."""
