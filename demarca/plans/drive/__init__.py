"""Jobs that process the cloud drive's listings, folder trees and mirror."""
