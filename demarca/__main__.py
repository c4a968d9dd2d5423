from demarca.cli import main

raise SystemExit(main())
